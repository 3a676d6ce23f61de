ledger AS (
    SELECT *
    FROM txn_ledger
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
)

WITH {ledger_records},
moves AS (
    SELECT userId, count(*)::BIGINT AS n_records,
        list({'excess': 0.0::DOUBLE, 'peak': 0.0::DOUBLE, 'move': amount - 10000} ORDER BY seq) FILTER (NOT isnan(amount)) AS steps
    FROM ledger
    WHERE userId IS NOT NULL
    GROUP BY userId
),
folded AS (
    SELECT userId, n_records,
        list_reduce(
            list_prepend({'excess': 0.0::DOUBLE, 'peak': 0.0::DOUBLE, 'move': 0.0::DOUBLE}, coalesce(steps, [])),
            lambda acc, r: {
                'excess': greatest(0.0, acc.excess + r.move),
                'peak': greatest(acc.peak, acc.excess + r.move),
                'move': 0.0::DOUBLE
            }
        ) AS s
    FROM moves
)
SELECT userId, s.excess AS excess, s.peak AS peak, n_records FROM folded

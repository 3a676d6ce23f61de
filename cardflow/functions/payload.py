"""Decode and encode transaction payloads with built-in variant functions.

Decoding follows the rules of a strict JSON object mapper, expressed with
Spark's variant functions so that it runs inside the JVM:

* the text must hold exactly one JSON object, optionally surrounded by white
  space; broken JSON, arrays, scalars and the literal ``null`` are rejected;
* every field name must belong to the transaction (or, inside ``items``, to
  the item) schema; an unknown name rejects the whole payload;
* missing or null ``amount``, ``price`` and ``quantity`` become 0, numeric
  strings are read as numbers, a fractional ``quantity`` is cut toward zero;
* numbers and booleans in text fields become their text, digit for digit; an
  object or array where a scalar belongs rejects the payload;
* of several fields with one name, the last counts.

Rejections carry one reason, the first that applies of ``null_or_empty``,
``malformed_json``, ``not_an_object``, ``unknown_field`` and ``bad_value``.

The decoder is a chain of projections. Each stage materialises what the next
one reads -- the object map, the field values, their JSON kinds -- so every
lookup and type test runs once per value. Lambdas over item arrays only read
fields of structs built by the previous stage; Spark evaluates those lambdas
without eliminating repeated sub-expressions, so nothing heavy is repeated
inside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schema import ITEM_FIELDS, TRANSACTION_FIELDS

NULL_OR_EMPTY = "null_or_empty"
MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
REASONS = [NULL_OR_EMPTY, MALFORMED_JSON, NOT_AN_OBJECT, UNKNOWN_FIELD, BAD_VALUE]

_NUMERIC_KIND = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_INT_MAX_EXCLUSIVE = 2147483648.0
_INT_MIN_EXCLUSIVE = -2147483649.0
_TEXT_FIELDS = ["transactionId", "userId", "location", "type"]

# A number that is the value of a text field, at either level.
_JSON_SPACE = r"[ \t\r\n]*+"
_NUMBER_AS_TEXT = (
    rf'("(?:{"|".join([*_TEXT_FIELDS, "itemId", "name"])})"{_JSON_SPACE}:{_JSON_SPACE})'
    rf"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?={_JSON_SPACE}[,}}])"
)

# Kinds ``schema_of_variant`` reports for values that read cleanly into an
# item's text and number fields; an item array whose merged schema uses only
# these is decoded by one typed cast instead of per-element lambdas.
_NUMBER_KINDS = r"VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)"
_TEXT_KINDS = rf"STRING|BOOLEAN|{_NUMBER_KINDS}"
_PLAIN_ITEM_FIELD = rf"^((itemId|name): ({_TEXT_KINDS})|(price|quantity): ({_NUMBER_KINDS}))$"
_ITEMS_DDL = "array<struct<itemId:string,name:string,price:double,quantity:int>>"
_PLAIN_ITEMS_DDL = "array<struct<itemId:string,name:string,price:double,quantity:double>>"

# A whole payload whose schema (fields sorted by name, as ``schema_of_variant``
# prints them) uses only known fields of these kinds decodes by one typed cast.
_NEXT = r"(?:, |(?=>))"
_PLAIN_ITEM = (
    rf"OBJECT<(?:itemId: (?:{_TEXT_KINDS}){_NEXT})?(?:name: (?:{_TEXT_KINDS}){_NEXT})?"
    rf"(?:price: (?:{_NUMBER_KINDS}){_NEXT})?(?:quantity: (?:{_NUMBER_KINDS}))?>"
)
_PLAIN_TRANSACTION = (
    rf"^OBJECT<(?:amount: (?:{_NUMBER_KINDS}){_NEXT})?"
    rf"(?:items: (?:VOID|ARRAY<VOID>|ARRAY<{_PLAIN_ITEM}>){_NEXT})?"
    rf"(?:location: (?:{_TEXT_KINDS}){_NEXT})?(?:transactionId: (?:{_TEXT_KINDS}){_NEXT})?"
    rf"(?:type: (?:{_TEXT_KINDS}){_NEXT})?(?:userId: (?:{_TEXT_KINDS}))?>$"
)
_PLAIN_TRANSACTION_DDL = (
    "struct<transactionId:string,userId:string,amount:double,location:string,type:string,"
    f"items:{_PLAIN_ITEMS_DDL}>"
)

# The text of such a payload in its usual form: known fields, text fields with
# texts that have no escapes, number fields with short numbers. It is one JSON value
# by construction and reads as ``_PLAIN_TRANSACTION_DDL`` in one pass. Negative
# numbers start with 1 to 9, so that no -0.0 comes up. Every repetition is
# possessive, which takes one step for each character and no stack.
_SHORT_NUMBER = r"(?:(?:0|-?+[1-9][0-9]{0,14}+)(?:\.[0-9]{1,9}+)?+|null)"
_SHORT_TEXT = r'(?:"[^"\\\x00-\x1F]*+"|null)'


def _fields(values: dict[str, str]) -> str:
    """Pattern of an object whose fields are named and valued as in ``values``."""
    colon = f'"{_JSON_SPACE}:{_JSON_SPACE}'
    field = "|".join(f"(?:{names}){colon}{value}" for names, value in values.items())
    return rf'\{{{_JSON_SPACE}(?:"(?:{field}){_JSON_SPACE}(?:,{_JSON_SPACE}(?=")|(?=\}})))*+\}}'


_USUAL_ITEM = _fields({"itemId|name": _SHORT_TEXT, "price|quantity": _SHORT_NUMBER})
_USUAL_ITEMS = rf"(?:null|\[{_JSON_SPACE}(?:{_USUAL_ITEM}{_JSON_SPACE}(?:,{_JSON_SPACE}(?=\{{)|(?=\])))*+\])"
_USUAL_TRANSACTION = (
    rf"^{_JSON_SPACE}"
    + _fields({"|".join(_TEXT_FIELDS): _SHORT_TEXT, "amount": _SHORT_NUMBER, "items": _USUAL_ITEMS})
    + rf"{_JSON_SPACE}\z"
)


def _kind(v: Column) -> Column:
    """JSON kind of a variant value (``STRING``, ``DECIMAL(5,2)``, ``OBJECT<..>``, ``VOID``...)."""
    return F.schema_of_variant(v)


def _absent(v: Column, kind: Column) -> Column:
    return v.isNull() | F.coalesce(kind == "VOID", F.lit(False))


def text_value(v: Column, kind: Column) -> tuple[Column, Column]:
    """(text, readable) of a string field: scalars become their text."""
    composite = F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))
    value = F.when(_absent(v, kind) | composite, F.lit(None).cast("string")).otherwise(
        F.try_variant_get(v, "$", "string")
    )
    return value, ~composite


def number_value(v: Column, kind: Column) -> tuple[Column, Column]:
    """(double, readable) of a number field: absent is 0, numeric text is read."""
    value = (
        F.when(_absent(v, kind), F.lit(0.0))
        .when(kind == "STRING", F.try_variant_get(v, "$", "string").try_cast("double"))
        .when(kind.rlike(_NUMERIC_KIND), F.try_variant_get(v, "$", "double"))
    )
    return value, value.isNotNull()


def int_from_number(number: Column) -> tuple[Column, Column]:
    """(int, readable) from a double: fractions are cut toward zero."""
    in_range = F.coalesce(
        ~F.isnan(number) & (number < F.lit(_INT_MAX_EXCLUSIVE)) & (number > F.lit(_INT_MIN_EXCLUSIVE)),
        F.lit(False),
    )
    return F.when(in_range, number.cast("int")), in_range


def _unknown_names(obj: Column, allowed: list[str]) -> Column:
    allowed_names = F.array(*[F.lit(n) for n in allowed])
    return F.coalesce(F.size(F.array_except(F.map_keys(obj), allowed_names)) > 0, F.lit(False))


def _field(obj: Column, name: str) -> Column:
    return F.try_element_at(obj, F.lit(name))


def _plain_items(kind: Column) -> Column:
    """True when an item array's merged schema holds only objects with known
    fields of scalar kinds (or only nulls)."""
    inner = F.regexp_extract(kind, r"^ARRAY<OBJECT<(.*)>>$", 1)
    fields_plain = F.forall(F.split(inner, ", "), lambda p: p.rlike(_PLAIN_ITEM_FIELD))
    return F.coalesce((kind == "ARRAY<VOID>") | ((F.length(inner) > 0) & fields_plain), F.lit(False))


def _zero_filled(item: Column) -> Column:
    return F.when(
        item.isNotNull(),
        F.struct(
            item["itemId"].alias("itemId"),
            item["name"].alias("name"),
            F.coalesce(item["price"], F.lit(0.0)).alias("price"),
            int_from_number(F.coalesce(item["quantity"], F.lit(0.0)))[0].alias("quantity"),
        ),
    )


def decode_variant_frame(df: DataFrame, variant: str, out: str = "tx", read: str | None = None) -> DataFrame:
    """Add struct ``out`` -- the six transaction fields and ``reason`` -- decoded
    from the parsed JSON in variant column ``variant``.

    A null variant is ``malformed_json``; callers decide ``null_or_empty``
    before parsing. ``reason`` is null for a valid payload. Payloads that are read
    already stand in struct column ``read`` (``_PLAIN_TRANSACTION_DDL``).

    Most payloads are plain: known fields holding scalars of the expected
    kinds. Their schema is read once and they are decoded by one typed cast.
    Every other payload goes through the field-by-field checks, which decide
    its reason.
    """
    kind, typed, slow = f"_{out}_kind", f"_{out}_typed", f"_{out}_slow"
    staged = df.withColumn(kind, F.schema_of_variant(F.col(variant)))
    plain = F.coalesce(F.col(kind).rlike(_PLAIN_TRANSACTION), F.lit(False))
    cast = F.when(plain, F.try_variant_get(F.col(variant), "$", _PLAIN_TRANSACTION_DDL))
    staged = staged.withColumn(typed, F.coalesce(F.col(read), cast) if read else cast)
    staged = staged.withColumn(slow, F.when(F.col(typed).isNull(), F.col(variant)))
    checked = _checked_frame(staged, slow, f"{out}_checked")
    fast = F.col(typed)
    fast_items = fast["items"]
    out_of_range = F.coalesce(
        F.exists(fast_items, lambda x: x.isNotNull() & ~int_from_number(F.coalesce(x["quantity"], F.lit(0.0)))[1]),
        F.lit(False),
    )
    fast_result = F.struct(
        fast["transactionId"].alias("transactionId"),
        fast["userId"].alias("userId"),
        F.coalesce(fast["amount"], F.lit(0.0)).alias("amount"),
        fast["location"].alias("location"),
        fast["type"].alias("type"),
        F.transform(fast_items, _zero_filled).alias("items"),
        F.when(out_of_range, F.lit(BAD_VALUE)).cast("string").alias("reason"),
    )
    result = F.when(fast.isNotNull(), fast_result).otherwise(F.col(f"{out}_checked"))
    # The decoded struct leaves through a one-element generator. Filters on it
    # (valid rows, quarantine, reasons) then stay above the generator instead
    # of being pushed into -- and repeating -- every stage of the decoder.
    kept = [F.col(c) for c in df.columns if c != out]
    return checked.select(*kept, F.explode(F.array(result)).alias(out))


def _checked_frame(df: DataFrame, variant: str, out: str) -> DataFrame:
    """Field-by-field decoding of the payloads in ``variant`` (null rows are
    skipped cheaply), adding struct ``out``."""
    s = [f"_{out}_{i}" for i in range(8)]
    v = F.col(variant)
    staged = df.withColumn(s[0], F.try_variant_get(v, "$", "map<string,variant>"))
    obj = F.col(s[0])
    staged = staged.withColumn(
        s[1],
        F.struct(
            *[_field(obj, name).alias(name) for name in TRANSACTION_FIELDS],
            _unknown_names(obj, TRANSACTION_FIELDS).alias("unknown"),
        ),
    )
    f = {name: F.col(f"{s[1]}.{name}") for name in TRANSACTION_FIELDS}
    staged = staged.withColumn(
        s[2],
        F.struct(
            *[_kind(f[name]).alias(name) for name in _TEXT_FIELDS + ["amount", "items"]],
            F.try_variant_get(f["items"], "$", "array<variant>").alias("elements"),
        ),
    )
    k = {name: F.col(f"{s[2]}.{name}") for name in _TEXT_FIELDS + ["amount", "items"]}
    plain = _plain_items(k["items"])
    # Arrays of plain items take the typed cast; the rest go element by element.
    elements = F.when(~plain, F.col(f"{s[2]}.elements"))
    # Items: object map and field values of each element.
    staged = staged.withColumn(
        s[3],
        F.transform(
            elements,
            lambda e: F.struct(
                (e.isNull() | F.coalesce(F.is_variant_null(e), F.lit(False))).alias("is_null"),
                F.try_variant_get(e, "$", "map<string,variant>").alias("obj"),
            ),
        ),
    )
    staged = staged.withColumn(
        s[4],
        F.transform(
            F.col(s[3]),
            lambda e: F.struct(
                e["is_null"].alias("is_null"),
                e["obj"].isNull().alias("not_object"),
                _unknown_names(e["obj"], ITEM_FIELDS).alias("unknown"),
                *[_field(e["obj"], name).alias(name) for name in ITEM_FIELDS],
            ),
        ),
    )
    staged = staged.withColumn(
        s[5],
        F.transform(
            F.col(s[4]),
            lambda e: F.struct(
                e["is_null"].alias("is_null"),
                e["not_object"].alias("not_object"),
                e["unknown"].alias("unknown"),
                *[e[name].alias(name) for name in ITEM_FIELDS],
                *[_kind(e[name]).alias(f"k_{name}") for name in ITEM_FIELDS],
            ),
        ),
    )

    def item_values(e: Column) -> Column:
        item_id, ok_id = text_value(e["itemId"], e["k_itemId"])
        name, ok_name = text_value(e["name"], e["k_name"])
        price, ok_price = number_value(e["price"], e["k_price"])
        quantity, ok_quantity = number_value(e["quantity"], e["k_quantity"])
        return F.struct(
            e["is_null"].alias("is_null"),
            e["not_object"].alias("not_object"),
            e["unknown"].alias("unknown"),
            item_id.alias("itemId"),
            name.alias("name"),
            price.alias("price"),
            quantity.alias("quantity_number"),
            (ok_id & ok_name & ok_price & ok_quantity).alias("ok"),
        )

    staged = staged.withColumn(s[6], F.transform(F.col(s[5]), item_values))

    def item_final(e: Column) -> Column:
        quantity, ok_quantity = int_from_number(e["quantity_number"])
        return F.struct(
            e["is_null"].alias("is_null"),
            (~e["is_null"] & e["not_object"]).alias("not_object"),
            (~e["is_null"] & ~e["not_object"] & e["unknown"]).alias("unknown"),
            (~e["is_null"] & (e["not_object"] | ~(e["ok"] & ok_quantity))).alias("bad"),
            F.when(
                ~e["is_null"],
                F.struct(
                    e["itemId"].alias("itemId"),
                    e["name"].alias("name"),
                    e["price"].alias("price"),
                    quantity.alias("quantity"),
                ),
            ).alias("item"),
        )

    staged = staged.withColumn(s[7], F.transform(F.col(s[6]), item_final))
    items_state = F.col(s[7])

    tid, ok_tid = text_value(f["transactionId"], k["transactionId"])
    uid, ok_uid = text_value(f["userId"], k["userId"])
    amount, ok_amount = number_value(f["amount"], k["amount"])
    location, ok_loc = text_value(f["location"], k["location"])
    txn_type, ok_type = text_value(f["type"], k["type"])
    items_absent = _absent(f["items"], k["items"])
    typed = F.try_variant_get(f["items"], "$", _PLAIN_ITEMS_DDL)
    quantity_out_of_range = F.exists(
        typed, lambda x: x.isNotNull() & ~int_from_number(F.coalesce(x["quantity"], F.lit(0.0)))[1]
    )
    items_ok = items_absent | F.col(f"{s[2]}.elements").isNotNull()
    item_unknown = F.coalesce(F.exists(items_state, lambda e: e["unknown"]), F.lit(False))
    item_bad = F.coalesce(F.exists(items_state, lambda e: e["bad"]), F.lit(False)) | (
        plain & ~items_absent & (typed.isNull() | F.coalesce(quantity_out_of_range, F.lit(False)))
    )
    reason = (
        F.when(v.isNull(), F.lit(MALFORMED_JSON))
        .when(obj.isNull(), F.lit(NOT_AN_OBJECT))
        .when(F.col(f"{s[1]}.unknown") | item_unknown, F.lit(UNKNOWN_FIELD))
        .when(~(ok_tid & ok_uid & ok_amount & ok_loc & ok_type & items_ok) | item_bad, F.lit(BAD_VALUE))
    )
    result = F.struct(
        tid.alias("transactionId"),
        uid.alias("userId"),
        amount.alias("amount"),
        location.alias("location"),
        txn_type.alias("type"),
        F.when(items_absent, F.lit(None).cast(_ITEMS_DDL))
        .when(plain, F.transform(typed, _zero_filled))
        .otherwise(F.transform(items_state, lambda e: e["item"]))
        .alias("items"),
        reason.alias("reason"),
    )
    return staged.withColumn(out, result).drop(*s)


def exactly_one_json_value(text: Column) -> Column:
    """True when ``text`` is one JSON value with nothing but white space around it.

    The length of an array is read up to its closing bracket. A text that closes
    the added bracket itself has one length whatever follows it, so it can't
    pass with and without a further element.
    """
    length = lambda end: F.json_array_length(F.concat(F.lit("["), text, F.lit(end)))
    return F.coalesce((length("]") == 1) & (length(",0]") == 2), F.lit(False))


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser keep the last of several fields with one
    name; by default it rejects the text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: Column) -> Column:
    """Variant of exactly one JSON value, else null. Numbers in text fields are
    quoted first, so that ``7.50`` does not become ``7.5``."""
    return F.when(
        exactly_one_json_value(text) & F.is_valid_utf8(text),
        F.try_parse_json(F.regexp_replace(text, _NUMBER_AS_TEXT, '$1"$2"')),
    )


def decode_frame(df: DataFrame, text: str, missing: str, out: str = "tx") -> DataFrame:
    """Add struct ``out`` (six transaction fields and ``reason``) decoded from
    JSON text column ``text``; boolean column ``missing`` flags null or empty
    raw values, which are rejected as ``null_or_empty``.

    Texts in the usual form are read in one pass; only the others are parsed to
    variants, which takes longer."""
    parsed, read = f"_{out}_json", f"_{out}_read"
    keep_last_of_repeated_keys(df.sparkSession)
    usual = F.is_valid_utf8(text) & F.col(text).rlike(_USUAL_TRANSACTION)
    staged = df.withColumn(read, F.when(~F.col(missing) & usual, F.from_json(text, _PLAIN_TRANSACTION_DDL)))
    staged = staged.withColumn(parsed, F.when(~F.col(missing) & F.col(read).isNull(), parse_json(F.col(text))))
    decoded = decode_variant_frame(staged, parsed, out, read)
    fixed = F.col(out).withField(
        "reason", F.when(F.col(missing), F.lit(NULL_OR_EMPTY)).otherwise(F.col(out)["reason"])
    )
    return decoded.withColumn(out, fixed).drop(parsed, read)


def transaction_json(*, items_col: str = "items") -> Column:
    """JSON text of the six transaction fields, writing nulls as JSON null.

    NaN and infinite amounts are written as the strings ``"NaN"`` and
    ``"Infinity"``, which the decoder reads back to the same double.
    """
    fields = [F.col(c) for c in TRANSACTION_FIELDS[:-1]] + [F.col(items_col).alias("items")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

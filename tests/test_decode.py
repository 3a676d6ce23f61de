"""Decoding rules of transaction payloads, one case per rule, plus the
encode/decode round trip. All payloads are made up for the tests."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import is_valid_utf8

from cardflow.functions import payload
from cardflow.sources import wire
from cardflow.sources.window_counts import malformed_window_counts
from cardflow.sinks.envelopes import encode_transactions
from samples import envelopes, ledger, sample_payload


def decode(spark, values):
    return wire.decode_envelopes(envelopes(spark, values)).orderBy("offset").collect()


CASES = [
    (b'{"userId":"a"}', None),
    (b'{"amount":"12.5"}', None),
    (b'{"userId":7}', None),
    (b'{"items":[{"quantity":1.9}]}', None),
    (b'  \n {"type":"debit"} \n', None),
    (b'{"userId":"a"}]', "malformed_json"),
    (b'{"userId":"a"}] junk', "malformed_json"),
    (b'{"userId":"a"}],[1', "malformed_json"),
    (b'{"userId":"a"},{"userId":"b"}] x', "malformed_json"),
    (b'{"userId":"a","zz":1}', "unknown_field"),
    (b'{"items":[{"itemId":"x","color":"red"}]}', "unknown_field"),
    (b'{bad', "malformed_json"),
    (b'{"a":1} trailing', "malformed_json"),
    (b'[{"userId":"a"}]', "not_an_object"),
    (b"null", "not_an_object"),
    (b"42", "not_an_object"),
    (b"", "null_or_empty"),
    (None, "null_or_empty"),
    (b'{"amount":"abc"}', "bad_value"),
    (b'{"amount":true}', "bad_value"),
    (b'{"userId":{"id":1}}', "bad_value"),
    (b'{"items":{"itemId":"x"}}', "bad_value"),
    (b'{"items":[1]}', "bad_value"),
    (b'{"items":[{"quantity":1e12}]}', "bad_value"),
    (b'{"items":[{"price":"cheap"}]}', "bad_value"),
    (b'{"zz":1,"amount":"abc"}', "unknown_field"),
]


@pytest.mark.parametrize("payload,reason", CASES)
def test_reason(spark, payload, reason):
    assert decode(spark, [payload])[0].reason == reason


def test_coercions(spark):
    rows = decode(spark, [b'{"userId":"a"}', b'{"amount":"12.5"}', b'{"userId":7}', b'{"items":[{"quantity":1.9}]}',
                          b'{"items":[{"quantity":-2.7,"price":"3.5"},null]}', b'{"items":null}', b'{"items":[]}'])
    assert rows[0].amount == 0.0 and rows[0].userId == "a" and rows[0].transactionId is None and rows[0].items is None
    assert rows[1].amount == 12.5
    assert rows[2].userId == "7"
    assert rows[3].items[0].asDict() == {"itemId": None, "name": None, "price": 0.0, "quantity": 1}
    assert rows[4].items[0].quantity == -2 and rows[4].items[0].price == 3.5 and rows[4].items[1] is None
    assert rows[5].items is None and rows[6].items == []


def test_numbers_in_text_fields_keep_their_digits(spark):
    rows = decode(spark, [b'{"userId":7.50,"location": 1e5 }', b'{"items":[{"itemId":0.10,"name":-3}]}',
                          b'{"location":"x\\"userId\\":7.50,","amount":7.50}', b'{"userId":07}'])
    assert (rows[0].userId, rows[0].location) == ("7.50", "1e5")
    assert (rows[1]["items"][0].itemId, rows[1]["items"][0].name) == ("0.10", "-3")
    assert (rows[2].location, rows[2].amount) == ('x"userId":7.50,', 7.5)
    assert rows[3].reason == "malformed_json"


def test_last_of_repeated_fields_counts(spark):
    row = decode(spark, [b'{"userId":"a","amount":1,"userId":"b","items":[{"price":1,"price":2}]}'])[0]
    assert (row.reason, row.userId, row["items"][0].price) == (None, "b", 2.0)


def test_text_kept_exactly(spark):
    rows = decode(spark, ['{"location":"  Côte d\'Ivoire ","type":"Débit"}'.encode()])
    assert rows[0].location == "  Côte d'Ivoire " and rows[0].type == "Débit"


def test_every_record_lands_once(spark):
    values = [sample_payload(0), b"{bad", None, b'{"zz":1}', sample_payload(1)]
    decoded = wire.decode_envelopes(envelopes(spark, values))
    valid = wire.valid_transactions(decoded).count()
    invalid = wire.invalid_payloads(decoded).count()
    assert (valid, invalid) == (2, 3)


def test_fail_on_invalid_raises(spark):
    decoded = wire.decode_envelopes(envelopes(spark, [sample_payload(0), b"{bad"]))
    with pytest.raises(Exception, match="invalid transaction payload"):
        wire.fail_on_invalid(decoded).collect()
    ok = wire.decode_envelopes(envelopes(spark, [sample_payload(0)]))
    assert wire.fail_on_invalid(ok).count() == 1


text = st.one_of(st.none(), st.text(max_size=12))
amount = st.one_of(st.floats(allow_nan=True, allow_infinity=False, width=64), st.integers(-10**6, 10**6).map(float))
item = st.tuples(text, text, st.floats(allow_nan=False, allow_infinity=False, width=64), st.integers(-5, 5))
items = st.one_of(st.none(), st.lists(item, max_size=3))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(text, text, amount, text, text, items), min_size=1, max_size=6))
def test_encode_then_decode_round_trips(spark, rows):
    df = ledger(spark, [dict(transactionId=a, userId=b, amount=c, location=d, type=e, items=f) for a, b, c, d, e, f in rows])
    encoded = encode_transactions(df, carry=["seq"]).orderBy("seq").collect()
    back = decode(spark, [r.value.encode("utf-8") for r in encoded])
    for original, decoded in zip(df.orderBy("seq").collect(), back):
        assert decoded.reason is None
        for name in ("transactionId", "userId", "location", "type"):
            assert decoded[name] == original[name]
        assert decoded.amount == original.amount or (math.isnan(decoded.amount) and math.isnan(original.amount))
        assert decoded["items"] == original["items"]


def test_window_start_outside_the_calendar_is_malformed(spark):
    key = b"12345678" + (9_223_372_036_854_770_000).to_bytes(8, "big")
    rows = spark.createDataFrame([(bytearray(key), bytearray(8))], "key binary, value binary")
    assert malformed_window_counts(rows).count() == 1


USUAL = [
    b'{"transactionId":"t","userId":"\xc3\xbc","amount":12.50,"location":null,"type":"debit","items":[{"itemId":"i","name":"n","price":0.1,"quantity":2.9}]}',
    b' { "type" : "a" , "type" : "b" , "userId" : "x", "userId" : null, "amount" : -3 } \n',
    b'{"items":[{},{"price":null,"quantity":-7.5}],"amount":999999999999999.123456789}',
    b'{"items":[{"quantity":3000000000}]}',
    b'{"items":[' + b",".join([b'{"itemId":"i"}'] * 20_000) + b"]}",
    b"{}",
]
UNUSUAL = [b'{"amount":-0.0}', b'{"userId":7.50}', b'{"userId":"a\\n"}', b'{"userId":"a",}', b'{"userId":"\xff"}', b'{"amount":01}', b'{"userId":"a"},{}', b'{"items":[{},]}']


def test_reading_in_one_pass_equals_the_field_by_field_checks(spark, monkeypatch):
    text = envelopes(spark, USUAL + UNUSUAL).orderBy("offset").selectExpr("cast(value as string) text")
    assert [r[0] for r in text.select(text.text.rlike(payload._USUAL_TRANSACTION) & is_valid_utf8("text")).collect()] == [True] * len(USUAL) + [False] * len(UNUSUAL)
    found = decode(spark, USUAL + UNUSUAL)
    monkeypatch.setattr(payload, "_USUAL_TRANSACTION", "(?!)")
    assert list(map(str, found)) == list(map(str, decode(spark, USUAL + UNUSUAL)))

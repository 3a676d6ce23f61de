"""Place and reason of the first fault in uploaded files. All bodies are made up
for the tests, the broken ones deliberately."""

from __future__ import annotations

import json

import pytest

from cardflow.plans import uploads
from cardflow.schema import TRANSACTION_FILES
from cardflow.sources import files
from samples import at, sample_payload

GOOD = '{"userId":"a","items":[{"itemId":"x"}]}'
CASES = [
    (None, (0, "not_an_array")),
    ("", (0, "not_an_array")),
    (" {}", (0, "not_an_array")),
    ("[]", None),
    ("\ufeff [" + GOOD + "] ", None),
    ("[", (0, "malformed_json")),
    ("[] x", (0, "malformed_json")),
    (f"[{GOOD}", (1, "malformed_json")),
    (f"[{GOOD},]", (1, "malformed_json")),
    (f"[{GOOD} {GOOD}]", (1, "malformed_json")),
    (f"[{GOOD}]]", (1, "malformed_json")),
    (f"[{GOOD},NaN]", (1, "malformed_json")),
    (f"[{GOOD},01]", (1, "malformed_json")),
    (f"[{GOOD},1,{{bad]", (1, "not_an_object")),
    (f"[{GOOD},null]", (1, "not_an_object")),
    (f'[{GOOD},{{"zz":1}},{{"amount":"x"}}', (1, "unknown_field")),
    (f'[{GOOD},{{"amount":"x"}},{{"zz":1}}]', (1, "bad_value")),
    (f'[{GOOD},{{"userId":"a","userId":"b"}},{{', (2, "malformed_json")),
    ("[" * 5000, (0, "malformed_json")),
]


def faults(spark, bodies):
    table = spark.createDataFrame([(str(i), body, at(i)) for i, body in enumerate(bodies)], TRANSACTION_FILES)
    found = {int(r.file_name): (r.pos, r.reason) for r in files.first_faults(table).collect()}
    rejected = {int(r.file_name) for r in files.rejected_documents(table).collect()}
    assert set(found) == rejected
    return [found.get(i) for i in range(len(bodies))]


def test_first_fault(spark):
    assert faults(spark, [body for body, _ in CASES]) == [fault for _, fault in CASES]


def test_text_cut_anywhere(spark):
    elements = [json.dumps(json.loads(sample_payload(i)), indent=1) for i in range(3)]
    body = "[" + " ,\n".join(elements) + "]"
    ends = [body.index(e) + len(e) for e in elements]
    cuts = range(1, len(body), 3)
    assert faults(spark, [body[:cut] for cut in cuts]) == [(sum(end <= cut for end in ends), "malformed_json") for cut in cuts]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_rejected_and_published_are_all_files(spark, data, request):
    folder = request.getfixturevalue(data)
    rejected = [r.file_name for r in uploads.rejected_upload_report(spark, folder).collect()]
    published = [r.file_name for r in uploads.publish_uploaded_files(spark, folder).where("status = 'published'").collect()]
    everything = [r.file_name for r in uploads.read_transaction_files(spark, folder).collect()]
    assert sorted(rejected + published) == sorted(everything)

"""Context words count by their distance in the text, on either side of a span."""

from __future__ import annotations

from spikelake.llm import personal_data


def test_context_reaches_over_other_matches_and_behind(spark):
    # the numbers are made up for the test
    a, b, c = "123-45-6789", "234-56-7890", "345-67-8901"
    texts = {f"SSN: {a}, {b}, {c}": [a, b, c], f"{a} (SSN)": [a], f"{a}, {b} are SSNs": [a, b], f"part {a}": [], f"SSN {'x' * 90} {a} {'x' * 90} SSN": []}
    rows = personal_data.find(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: [r.text[s.start : s.end] for s in r.personal_data if s.kind == "ssn"] for r in rows} == texts

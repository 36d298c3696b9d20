"""Tests for JSON document parsing, validation and reporting. Invalid documents are synthetic."""

import gzip
import json
import random

from feedmart.ingest import parsing
from feedmart.schemas import FEED_FILES
from feedmart.sources.scratch import materialize
from tests.helpers import make_dataframe, get_physical_plan, rows

BODIES_BY_STATUS = {
    "ok": [
        "[]",
        "{}",
        ' \n[{"user_id": 1}, {}]\r\n',
        '{"user_id": null, "posts": [null, {"tags": [null], "comments": [null]}]}',
        '{"age": "n/a", "date_created": 5, "name": {"first": "A"}, "extra": [[1]]}',
        '{"USER_ID": "another field"}',
        '{"name": "a", "name": "b"}',
    ],
    "blank": ["", " \t\r\n"],
    "malformed": [
        *(
            "[",
            '[{"user_id": 1}',
            '[{"user_id": "x"}',
            "[{},]",
            "<html>",
            "\u00a0",
            "{'a': 1}",
        ),
        *(
            "[] []",
            "{},{}",
            "[]]",
            "{} x",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1.}',
            "{1.50: 1.50}",
        ),
        *(
            '[], "more": []',
            '[]}, "sealed": {"a": []',
            '{"a": "line\nbreak"}',
            "/* note */ {}",
        ),
    ],
    "wrong_shape": [
        '"export not ready"',
        "1.50",
        "null",
        "true",
        "[1]",
        "[{}, null]",
        "[[{}]]",
    ],
    "wrong_type": [
        *(
            '{"user_id": "1"}',
            '{"user_id": ""}',
            '{"user_id": 1.0}',
            '{"user_id": true}',
        ),
        *('{"user_id": 9223372036854775808}', '{"posts": {}}', '[{}, {"posts": [1]}]'),
        '{"posts": [{"reactions": {"like": "many"}}]}',
        '{"posts": [{"reactions": []}]}',
        '{"posts": [{"tags": "a"}]}',
        '{"posts": [{"comments": [{"user_id": []}]}]}',
    ],
}


def documents(spark, bodies):
    return make_dataframe(
        spark, FEED_FILES, [{"file_id": n, "body": b} for n, b in enumerate(bodies)]
    )


def get_validation_statuses(spark, bodies) -> dict[str, str]:
    results = rows(
        parsing.validate_documents(documents(spark, bodies)), "file_id", "verdict"
    )
    return {bodies[file_id]: status for file_id, status in results}


def test_validation_classifies_each_error_type(spark):
    expected = {
        body: status for status, bodies in BODIES_BY_STATUS.items() for body in bodies
    }
    assert get_validation_statuses(spark, list(expected)) == expected


def test_malformed_status_matches_python_parser_on_fuzzed_json(spark):
    valid_json = '[{"user_id":1, "age":2.50, "name": "a\\"b: 1.50,", "posts": [{"tags": [1e3, "x"]}]}]'
    rng = random.Random(7)
    bodies = set()
    for _ in range(4000):
        body = valid_json
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(body) + 1)
            replacement = rng.choice(["", *'{}[]",:\\.e-0 '])
            body = body[:position] + replacement + body[position + rng.randint(0, 2) :]
        bodies.add(body)

    def is_invalid_json(body):
        try:
            json.loads(body)
        except ValueError:
            return True
        return False

    statuses = get_validation_statuses(spark, sorted(bodies))
    malformed = {body for body in bodies if statuses[body] == "malformed"}
    assert malformed == set(filter(is_invalid_json, bodies))


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    numbers = ["30", "-1", "-0", "-0.0", "9" * 30, "25.7", "25.0"]
    numbers += ["25.70", "1e3", "1.5E-2", "12345678.9", "0.0001"]
    rng = random.Random(8)
    numbers += [
        f"{rng.uniform(-1, 1) * 10 ** rng.randint(-4, 9):.{rng.randint(1, 10)}f}"
        for _ in range(5000)
    ]
    name = 'quoted \\" 1.50, "age": 2.50}'
    bodies = [f'{{"name": {json.dumps(name)}, "age": {number}}}' for number in numbers]
    records = parsing.accepted_records(
        parsing.parse_documents(documents(spark, bodies))
    )
    assert rows(records, "file_id", "age", "name") == [
        (n, x, name) for n, x in enumerate(numbers)
    ]


def test_negative_zero_parses_as_zero_only_in_numeric_fields(spark):
    body = '{"user_id": -0, "age": -0, "posts": [{"post_id" : -0, "tags": [-0, -0e1]}]}'
    records = parsing.accepted_records(
        parsing.parse_documents(documents(spark, [body]))
    )
    assert rows(records, "user_id", "age", "posts.post_id", "posts.tags") == [
        (0, "-0", [0], [["-0", "-0e1"]])
    ]


def test_rejected_document_yields_no_records_and_retains_body(spark):
    partially_valid = '[{"user_id": 1}, {"user_id": "two"}]'
    parsed = parsing.parse_documents(
        documents(spark, [partially_valid, '{"user_id": 3}'])
    )
    assert rows(parsing.accepted_records(parsed), "user_id") == [(3,)]
    assert rows(parsing.rejected_documents(parsed)) == [
        (0, "wrong_type", partially_valid)
    ]


def test_materialized_records_support_nested_schema_pruning(spark, settings):
    parsed = materialize(
        parsing.parse_documents(documents(spark, ["[]", "[{}, {}]", ""]))
    )
    ids = parsing.accepted_records(parsed).select("user_id")
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        assert "ReadSchema: struct<record:struct<user_id:bigint>>" in get_physical_plan(
            ids
        )
    assert rows(ids) == [(None,), (None,)]


def test_duplicate_files_reference_first_occurrence(spark):
    report = parsing.file_validation_report(
        documents(spark, ["", "[{}]", "", "[{}] ", "[{}]", ""])
    )
    assert rows(report, "file_id", "user_records", "copy_of") == [
        (0, None, None),
        (1, 1, None),
        (2, None, 0),
        (3, 1, None),
        (4, 1, 1),
        (5, None, 0),
    ]

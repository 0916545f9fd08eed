"""Tests for raw zone repair. The files and their corruption are synthetic."""

import json
from collections import defaultdict

import pytest

from tests.builders import make_file_version
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    snapshot_data_files,
    collect_dicts,
    load,
    stop,
    table,
)
from tickerlake.functions.json_salvage import close_array
from tickerlake.jobs import repair
from tickerlake.plans.raw_zone import raw_zone_repair_job

PATH_TEMPLATE = "raw/company_financials/symbol={}/date=2024-01-06/filings.json"
FIRST_RECORD = '{"b": "}]\\"{", "a": {"nested": [{}]}, "n": NaN}'
SECOND_RECORD = '{"u": "\\u00e9\\ud83d\\ude00\\n", "x": -1.5e-3, "t": [true, false, null], "i": -Infinity, "j": Infinity}'


def test_close_array_keeps_exactly_the_complete_records_at_any_truncation_offset():
    full_json = f" [ {FIRST_RECORD} , {SECOND_RECORD} ]"
    for offset in range(len(full_json)):
        record_ends = [
            full_json.index(record) + len(record)
            for record in (FIRST_RECORD, SECOND_RECORD)
            if record in full_json[:offset]
        ]
        assert close_array(full_json[:offset]) == (
            f"{full_json[: record_ends[-1]]}]" if record_ends else None
        )


@pytest.mark.parametrize(
    "text",
    [
        None,
        "{}",
        "[{}] x",
        "[{}, 1",
        "[{} {}",
        '[{}, {"a": nope',
        '[{}, {"a" 1',
        "[{},]",
    ],
)
def test_close_array_rejects_corruption_other_than_truncation(text):
    assert close_array(text) is None


def test_repair_applies_each_action_when_rerun_after_crash(
    spark, tmp_path, monkeypatch
):
    histories = {
        "EMPTY": ["[{}]", " "],
        "RESTORED": ["[{}]", "[{}, {}]", "[]", "[", f"[{FIRST_RECORD},"],
        "SALVAGED": ["[]", f"[{FIRST_RECORD}, {FIRST_RECORD}, {SECOND_RECORD[:20]}"],
        "LOST": ["[]", f"[{FIRST_RECORD[:-1]}"],
        "": ["["],
    }
    bodies = [
        (symbol, body) for symbol, history in histories.items() for body in history
    ]
    versions = [
        {
            **make_file_version(PATH_TEMPLATE.format(symbol), body, "2024-01-06"),
            "version_id": version_id,
        }
        for version_id, (symbol, body) in enumerate(bodies)
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(repair, "read_slots", stop)
        repair.repair(table(spark, "raw_objects", versions), str(tmp_path))
    expected = {
        "EMPTY": ("kept", 1, 0),
        "RESTORED": ("restored", 3, 2),
        "SALVAGED": ("salvaged", 8, 2),
    }
    assert_rows(
        repair.repair(table(spark, "raw_objects", versions), str(tmp_path)),
        [
            (PATH_TEMPLATE.format(symbol), *row)
            for symbol, row in (expected | {"LOST": ("lost", None, 0)}).items()
        ],
    )
    assert {f"raw/{path}" for path in snapshot_data_files(tmp_path / "raw")} == set(
        map(PATH_TEMPLATE.format, expected)
    )
    assert (
        tmp_path / PATH_TEMPLATE.format("SALVAGED")
    ).read_text() == f"[{FIRST_RECORD}, {FIRST_RECORD}]"
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("path", "body"),
        [
            (PATH_TEMPLATE.format(symbol), histories[symbol][-1])
            for symbol in ("RESTORED", "SALVAGED", "LOST")
        ],
    )


def test_repair_of_sample_data_matches_stdlib_json_parser(spark, data_dir):
    def count_records(body):
        try:
            records = json.loads(body.strip() or "[]")
        except ValueError:
            return None
        return (
            len(records)
            if isinstance(records, list)
            and all(isinstance(record, dict) for record in records)
            else None
        )

    histories = defaultdict(list)
    for row in sorted(
        load(data_dir, "raw_objects"),
        key=lambda row: (row["written_at"], row["version_id"]),
    ):
        histories[row["path"]].insert(0, (row["version_id"], row["body"]))
    for row in collect_dicts(raw_zone_repair_job(spark, data_dir)):
        (latest_id, body), *older_versions = histories[row["path"]]
        candidates = [("kept", latest_id, count_records(body))]
        candidates += [
            ("restored", version_id, count_records(older_body))
            for version_id, older_body in older_versions
            if count_records(older_body)
        ]
        candidates += [
            ("salvaged", latest_id, count_records(close_array(body) or "?")),
            ("lost", None, 0),
        ]
        assert tuple(row.values())[1:] == next(
            candidate for candidate in candidates if candidate[2] is not None
        )

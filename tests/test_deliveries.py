"""Tests for CSV and ZIP ingestion. All corrupt files here are synthetic test data."""

import logging
import zipfile

import pyarrow as pa
import pytest

from tests.executions import executions
from tests.plain_deliveries import (
    read_delivered_rows,
    read_deliveries,
    find_duplicate_deliveries,
)
from tests.support import (
    RAW_DEFAULTS,
    arrow_table,
    assert_same_table,
    timestamp_at,
    make_csv_text,
    collect_dicts,
    run_sql,
    collect_tuples,
    values,
    make_zip,
)
from txlens.definitions import sql_definition
from txlens.incremental.queries import delivery_recall
from txlens.plans import intake, queries
from txlens.plans.silver import build_silver
from txlens.quality.queries import resent_deliveries
from txlens.quality.resends import find_resends
from txlens.schema import DELIVERY_SCHEMA, RAW_COLUMNS
from txlens.sources import csv_files, deliveries, files
from txlens.sources.bronze import DeliveryBronze, open_export
from txlens.sources.landing import read_landed_files
from txlens.sources.tables import InvalidInput, read_dataset

HEADER = ",".join(RAW_COLUMNS)


def landed(spark, *contents):
    """Build a DataFrame with one delivery per argument: ZIP bytes, CSV text, or a tuple of both."""
    rows = []
    for delivery_id, content in enumerate(contents):
        if not isinstance(content, tuple):
            content = (content, None) if isinstance(content, bytes) else (None, content)
        rows.append(
            dict(
                zip(
                    DELIVERY_SCHEMA.names,
                    (delivery_id, timestamp_at(delivery_id), *content),
                )
            )
        )
    return spark.createDataFrame(arrow_table(rows, DELIVERY_SCHEMA))


def archive(text, **options):
    return make_zip({"transactions.csv": text}, **options)


def read_all_raw_rows(data_dir):
    return read_delivered_rows(data_dir).select(RAW_COLUMNS)


def test_delivery_statuses_match_reference_reader(spark, data_dir):
    expected = [
        (
            r.delivery["delivery_id"],
            r.origin,
            r.status,
            r.member_count,
            r.missing_columns,
        )
        for r in read_deliveries(data_dir)
    ]
    assert sorted(collect_tuples(queries.delivery_intake(spark, data_dir))) == sorted(
        expected
    )


def test_parsed_rows_match_reference_reader(spark, data_dir):
    expected = read_delivered_rows(data_dir).drop_columns("landed_at")
    assert_same_table(queries.archive_csv_scan(spark, data_dir), expected)


def test_block_size_does_not_affect_rows_or_line_counts(spark, awkward_dir):
    source_df = read_dataset(spark, awkward_dir, "bronze_deliveries")
    unpacked_df = deliveries.unpack(source_df, block_chars=50)
    parsed_df = deliveries.parse_data_rows(unpacked_df, ["delivery_id", "landed_at"])
    assert_same_table(parsed_df, read_delivered_rows(awkward_dir))
    line_count = sum(filter(None, values(unpacked_df, "raw_lines")))
    assert line_count == sum(
        result.raw_lines for result in read_deliveries(awkward_dir)
    )


def test_silver_combines_rows_from_all_valid_deliveries(spark, data_dir):
    expected = run_sql(
        sql_definition("silver_build"), bronze_transactions=read_all_raw_rows(data_dir)
    )
    assert_same_table(queries.archive_silver_build(spark, data_dir), expected)


def test_build_reports_physical_line_count_as_raw_total(spark, data_dir):
    rows = read_all_raw_rows(data_dir)
    blank_count = (
        sum(result.raw_lines for result in read_deliveries(data_dir)) - rows.num_rows
    )
    row_based_report = run_sql(sql_definition("gated_build"), bronze_transactions=rows)
    expected = row_based_report.to_pylist()
    for metric in expected:
        if metric["item"] in ("total_registros_raw", "duplicatas_removidas"):
            metric["figure"] += blank_count
    assert blank_count > 0
    actual_df = queries.archive_gated_build(spark, data_dir)
    assert_same_table(
        actual_df, pa.Table.from_pylist(expected, row_based_report.schema)
    )


def get_delivery_metrics(data_dir):
    statement = f"""
        WITH typed AS (
            SELECT * REPLACE ((delivery_id, sending_address) AS sending_address)
            FROM ({sql_definition("typed_rows")})
        )
        SELECT delivery_id, count(*) AS silver_rows, {sql_definition("error_counts")}
        FROM ({sql_definition("surviving_rows")})
        GROUP BY ALL
    """
    metrics = run_sql(statement, raw=read_delivered_rows(data_dir)).to_pylist()
    return {row["delivery_id"]: row for row in metrics}


def test_raw_lines_reconcile_to_blank_duplicate_and_silver_counts(spark, data_dir):
    metrics = get_delivery_metrics(data_dir)
    expected = []
    for result in read_deliveries(data_dir):
        if result.status == "ok":
            delivery_id = result.delivery["delivery_id"]
            line_count = result.raw_lines
            parsed_count = len(result.rows)
            silver_count = metrics[delivery_id]["silver_rows"]
            expected.append(
                (
                    delivery_id,
                    line_count,
                    parsed_count,
                    silver_count,
                    line_count - parsed_count,
                    parsed_count - silver_count,
                )
            )
    assert sorted(
        collect_tuples(queries.raw_line_reconciliation(spark, data_dir))
    ) == sorted(expected)


def test_quality_metrics_are_computed_per_delivery(spark, data_dir):
    metrics = get_delivery_metrics(data_dir)
    parsed_counts = {
        r.delivery["delivery_id"]: len(r.rows) for r in read_deliveries(data_dir)
    }
    reports = collect_dicts(queries.delivery_gated_load(spark, data_dir))
    assert len(reports) == len(metrics)
    for report in reports:
        counts = metrics[report["delivery_id"]]
        row_count = counts["silver_rows"]
        problem_count = counts["problem_rows"]
        pct = (
            ((row_count - problem_count) * 20_000 + row_count) // (2 * row_count) / 100
        )
        assert report == {
            **counts,
            "raw_rows": parsed_counts[report["delivery_id"]],
            "conformity_pct": pct,
            "band": "critical" if pct < 90 else "warning" if pct < 95 else "ok",
            "passed": pct >= 95,
        }


def test_quality_gate_loads_passing_and_quarantines_failing_deliveries(spark, tmp_path):
    source_df = landed(
        spark, make_csv_text({}, {}), make_csv_text({"amount": "none"}), b"junk"
    )
    intake.load_gated_deliveries(source_df, str(tmp_path))

    def read_output(name, *columns):
        return collect_tuples(
            spark.read.parquet(str(tmp_path / name)), "delivery_id", *columns
        )

    assert read_output("silver/destination=accepted", "amount") == [(0, 12.5)]
    assert read_output("silver/destination=quarantine", "amount") == [(1, None)]
    assert read_output("rejected", "status") == [(2, "bad_archive")]
    reports_df = spark.read.json(str(tmp_path / "reports"))
    assert sorted(collect_tuples(reports_df, "delivery_id", "passed")) == [
        (0, True),
        (1, False),
    ]


def test_resends_match_full_row_comparison(spark, data_dir):
    assert sorted(
        collect_tuples(resent_deliveries(spark, data_dir))
    ) == find_duplicate_deliveries(data_dir)


def test_resends_are_detected_by_row_content_regardless_of_file_format(spark):
    row_a, row_b = {"amount": "1"}, {"amount": "2"}
    reformatted_csv = make_csv_text(
        row_b, row_a, columns=[*RAW_COLUMNS[::-1], "note"], line_end="\r\n"
    )
    source_df = landed(
        spark,
        make_csv_text(row_a, row_b),
        make_csv_text(row_a, row_b, row_b),
        archive(reformatted_csv),
    )
    assert collect_tuples(find_resends(source_df), "delivery_id", "original_id") == [
        (2, 0)
    ]


def test_each_failure_mode_maps_to_expected_status(spark):
    valid_csv = make_csv_text({})
    bad_checksum = archive(valid_csv, method=zipfile.ZIP_STORED).replace(
        b"Oceania", b"Atlanta"
    )
    cases = [
        ((None, None), "no_file"),
        (archive(valid_csv)[:-25], "bad_archive"),
        (bad_checksum, "bad_archive"),
        ((b"", valid_csv), "bad_archive"),
        (
            make_zip({"Transactions.csv": valid_csv, "a/transactions.csv": valid_csv}),
            "missing_member",
        ),
        (archive(""), "empty"),
        (f"\n{HEADER}\n  \n", "empty"),
        ("amount\n", "empty"),
        (make_csv_text({}, columns=RAW_COLUMNS[1:-1]), "missing_column"),
        (f"{HEADER}\n\t", "ok"),
    ]
    inspected_df = deliveries.inspect_deliveries(
        landed(spark, *(content for content, _ in cases))
    )
    assert values(inspected_df.orderBy("delivery_id"), "status") == [
        status for _, status in cases
    ]
    assert set(values(inspected_df, "missing_columns")) == {None, "anomaly,timestamp"}


def test_parser_preserves_field_text_and_strips_only_enclosing_quotes(spark):
    cases = {
        '"a,b"': "a,b",
        '""': None,
        '"say ""hi"", then"': 'say "hi", then',
        ' "x" ': ' "x" ',
        '5" disk': '5" disk',
        "back\\slash": "back\\slash",
        "NaN": "NaN",
        "a\u2028b\x0bc\x85": "a\u2028b\x0bc\x85",
        f'"{"é," * 40_000}"': "é," * 40_000,
    }
    text = make_csv_text(*({"purchase_pattern": field} for field in cases))
    parsed_df = deliveries.parse_data_rows(
        deliveries.unpack(landed(spark, archive(text)))
    )
    assert collect_tuples(parsed_df, "purchase_pattern", "anomaly") == [
        (value, "low_risk") for value in cases.values()
    ]


def test_parser_maps_columns_by_name_and_tolerates_ragged_rows(spark):
    header = '\ufeff"ANOMALY",extra,' + HEADER
    line = "first,x," + ",".join(RAW_DEFAULTS.values())
    source_df = landed(spark, f"{header}\r{line},surplus\r\nshort")
    rows = collect_dicts(
        deliveries.parse_data_rows(deliveries.unpack(source_df), keep=[])
    )
    short_row = {**dict.fromkeys(RAW_COLUMNS), "anomaly": "short"}
    assert rows == [{**RAW_DEFAULTS, "anomaly": "first"}, short_row]


def test_invalid_utf8_bytes_are_replaced_without_failing_delivery(spark):
    content = make_csv_text({"location_region": "Ásia"}).encode("latin-1")
    parsed_df = deliveries.scan_deliveries(landed(spark, archive(content)))
    assert values(parsed_df, "location_region") == ["\ufffdsia"]


def test_input_without_data_rows_writes_rejections_but_not_silver(spark, tmp_path):
    bronze = DeliveryBronze(landed(spark, b"junk", HEADER), str(tmp_path / "rejected"))
    with pytest.raises(InvalidInput, match="no data rows"):
        build_silver(bronze.rows(), str(tmp_path / "silver"))
    rejections = collect_tuples(
        spark.read.parquet(bronze.rejected_path), "delivery_id", "status"
    )
    assert sorted(rejections) == [(0, "bad_archive"), (1, "empty")]
    assert not (tmp_path / "silver").exists()


def test_empty_directory_or_table_fails_before_silver_is_written(
    spark, empty_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    with pytest.raises(InvalidInput, match="no data rows"):
        intake.load_landed_files(
            spark, *(str(tmp_path / name) for name in ("in", "silver", "rejected"))
        )
    with pytest.raises(InvalidInput, match="no data rows"):
        queries.archive_silver_build(spark, empty_dir)
    assert not (tmp_path / "silver").exists()


def test_landed_archive_takes_precedence_over_sibling_csv(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(archive(make_csv_text({"amount": "zipped"})))
    (tmp_path / "a.csv").write_text(make_csv_text({"amount": "stale"}))
    (tmp_path / "b.csv").write_text(
        make_csv_text({"amount": "plain"}, columns=RAW_COLUMNS[::-1])
    )
    parsed_df = deliveries.scan_deliveries(read_landed_files(spark, str(tmp_path)))
    assert sorted(values(parsed_df, "amount")) == ["plain", "zipped"]


def test_export_falls_back_to_csv_only_when_archive_is_missing(spark, tmp_path, caplog):
    csv_path = tmp_path / "export.csv"
    zip_path = tmp_path / "export.zip"
    csv_path.write_text(make_csv_text({"amount": "plain"}))
    with caplog.at_level(logging.WARNING):
        assert values(
            open_export(spark, str(csv_path), str(zip_path)).rows(), "amount"
        ) == ["plain"]
    assert "no archive" in caplog.text

    zip_path.write_bytes(
        make_zip({"export.csv": make_csv_text({"amount": "zipped"}) + "\n"})
    )
    export = open_export(spark, str(csv_path), str(zip_path))
    assert (values(export.rows(), "amount"), export.raw_total()) == (["zipped"], 2)

    with pytest.raises(FileNotFoundError, match="other.csv.*export.csv"):
        open_export(spark, str(csv_path), str(zip_path), member="other.csv").rows()


def test_every_landed_file_is_loaded_or_rejected_with_reason(spark, tmp_path, caplog):
    def make_sender_csv(sender):
        return make_csv_text({"sending_address": sender}, {"sending_address": sender})

    cases = {
        "a.zip": (archive(make_sender_csv("a")), "archive", "ok"),
        "B.ZIP": (archive(make_sender_csv("b")), "archive", "ok"),
        "C 100%+é.CSV": (make_sender_csv("c").encode(), "plain", "ok"),
        "sub/x=1/d.zip": (archive(make_sender_csv("d")), "archive", "ok"),
        "named": (archive(make_sender_csv("e")), "archive", "ok"),
        "named.csv": (make_sender_csv("stale").encode(), "plain", "superseded"),
        "cut.zip": (b"", "archive", "bad_archive"),
        "cut.CSV": (make_sender_csv("stale").encode(), "plain", "superseded"),
        "lost.csv": (make_sender_csv("f").encode(), "plain", "ok"),
        "blank.csv": (b"", "plain", "empty"),
        "other.zip": (make_zip({"notes.txt": "hello"}), "archive", "missing_member"),
        "notes.txt": (b"", "other", "unknown_kind"),
        "_SUCCESS": (b"", "other", "unknown_kind"),
        "late/.g.zip": (archive(make_sender_csv("g")), "archive", "hidden"),
        "_temporary/0/h.csv": (make_sender_csv("h").encode(), "plain", "hidden"),
    }
    landing_dir, silver_dir, rejected_dir = (
        tmp_path / name for name in ("in [1]", "silver", "rejected")
    )
    for name, (content, *_) in cases.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    archive_paths = [str(landing_dir / name) for name in ("named", "lost", "a.zip")]
    status_df = intake.load_landed_files(
        spark, str(landing_dir), str(silver_dir), str(rejected_dir), archive_paths
    )

    expected = [
        (name, kind, status, 2 * (status == "ok"))
        for name, (_, kind, status) in cases.items()
    ]
    assert sorted(collect_tuples(status_df)) == sorted(expected)
    assert sorted(
        values(spark.read.parquet(str(silver_dir)), "sending_address")
    ) == list("abcdef")
    rejections = collect_tuples(
        spark.read.parquet(str(rejected_dir)), "status", "members"
    )
    assert len(rejections) == 9 and ("missing_member", ["notes.txt"]) in rejections
    assert "no archive at" in caplog.text


@pytest.mark.parametrize("name", ["B.ZIP", "export", "day[1] {a}*.bin", "_export.zip"])
def test_explicit_archive_path_accepts_any_filename(spark, tmp_path, name):
    (tmp_path / name).write_bytes(make_zip({"export.csv": make_csv_text({})}))
    export = open_export(spark, str(tmp_path / "export.csv"), str(tmp_path / name))
    assert values(export.rows(), "amount") == ["12.5"]


def test_members_are_listed_and_only_target_member_must_be_readable(spark):
    zip_bytes = make_zip(
        {"transactions.csv": make_csv_text({}), "é/ notes": "hello"}, zipfile.ZIP_STORED
    )
    corrupt_archives = (
        zip_bytes.replace(word, word.upper()) for word in (b"hello", b"Oceania")
    )
    inspected_df = deliveries.inspect_deliveries(
        landed(spark, *corrupt_archives, make_zip({}), b"junk", HEADER)
    )
    statuses = values(inspected_df.orderBy("delivery_id"), "status")
    assert statuses == ["ok", "bad_archive", "missing_member", "bad_archive", "empty"]
    entries = [(1, "transactions.csv", True), (2, "é/ notes", True)]
    expected = [(delivery_id, *entry) for delivery_id in (0, 1) for entry in entries]
    expected.append((2, None, None, False))
    assert sorted(collect_tuples(deliveries.member_inventory(inspected_df))) == expected


def test_member_inventory_is_consistent_with_delivery_statuses(spark, sample_dir):
    inventory_df = queries.archive_member_inventory(spark, sample_dir)
    expected = [
        (r.delivery["delivery_id"], position or None, r.status != "missing_member")
        for r in read_deliveries(sample_dir)
        if r.member_count is not None
        for position in range(min(r.member_count, 1), r.member_count + 1)
    ]
    assert sorted(collect_tuples(inventory_df.drop("member_name"))) == sorted(expected)


def test_recall_matches_rebuild_from_remaining_deliveries(spark, sample_dir):
    metrics = get_delivery_metrics(sample_dir)
    failed_ids = [
        delivery_id
        for delivery_id, row in metrics.items()
        if row["problem_rows"] > 0.05005 * row["silver_rows"]
    ]
    typed_rows = run_sql(
        sql_definition("typed_rows"), raw=read_delivered_rows(sample_dir)
    )
    order_by = f"{sql_definition('is_fraud')} IS TRUE DESC, {sql_definition('lowest_row_first')}"
    statement = f"""
        SELECT
            sending_address, receiving_address, timestamp_unix,
            first(delivery_id ORDER BY place) AS recalled_delivery,
            if(bool_or(stays), 'restored', 'deleted') AS recall_action,
            first(delivery_id ORDER BY place) FILTER (stays) AS restored_delivery,
            first(transaction_type ORDER BY place) FILTER (stays) AS transaction_type,
            first(amount ORDER BY place) FILTER (stays) AS amount
        FROM (
            SELECT *, delivery_id NOT IN {failed_ids} AS stays,
                row_number() OVER (ORDER BY {order_by}, delivery_id) AS place
            FROM typed
        )
        GROUP BY 1, 2, 3 HAVING recalled_delivery IN {failed_ids}
    """
    assert_same_table(
        delivery_recall(spark, sample_dir), run_sql(statement, typed=typed_rows)
    )


def test_raw_line_count_includes_blank_lines_and_excludes_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(make_csv_text({}, {}) + "\n")
    (tmp_path / "b.csv").write_text(make_csv_text({}).rstrip())
    (tmp_path / "c.csv").write_text("")
    assert csv_files.count_raw_lines(spark, str(tmp_path)) == 4
    assert csv_files.read_csv(spark, str(tmp_path)).count() == 3


def test_mismatched_csv_headers_raise_instead_of_swapping_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(make_csv_text({}))
    (tmp_path / "b.csv").write_text(make_csv_text({}, columns=RAW_COLUMNS[::-1]))
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("strays", [1, 60])
def test_explicit_archives_in_landing_dir_are_resolved_from_its_listing(
    spark, tmp_path, monkeypatch, strays
):
    archive_paths = [tmp_path / f"é {i}%{'.Bin' * (i % 2)}" for i in range(40)]
    for path in archive_paths:
        path.write_bytes(archive(make_csv_text({"sending_address": path.name})))
    for i in range(strays):
        (tmp_path / f"é note {i}%").write_text("no archive")
    calls = []
    original_hadoop_path = files.hadoop_path
    monkeypatch.setattr(
        files,
        "hadoop_path",
        lambda *args: calls.append(args) or original_hadoop_path(*args),
    )
    landed_df = read_landed_files(spark, str(tmp_path), list(map(str, archive_paths)))
    assert len(calls) < 10
    with executions(spark) as stats:
        senders = values(deliveries.scan_deliveries(landed_df), "sending_address")
    assert sorted(senders) == sorted(path.name for path in archive_paths)
    # All archives are in the landing directory, so the scan for external archives reads no files.
    assert set(stats.metric("Scan binaryFile", "number of files read")) == {0, 40}

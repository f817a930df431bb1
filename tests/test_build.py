"""Tests for the quality report, the quality gate and the end-to-end build."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_matches_definition,
    assert_same_table,
    make_csv_text,
    get_file_mtimes,
    collect_dicts,
    run_sql,
    make_silver_df,
    collect_tuples,
)
from txlens.definitions import sql_definition
from txlens.plans import gate, queries
from txlens.plans.build import (
    STAGES,
    Build,
    Outputs,
    StageNotReady,
    read_published_metrics,
)
from txlens.schema import FLAGS
from txlens.sources.bronze import CsvBronze


def make_flags_df(spark, num_rows, num_flagged):
    flag_columns = [col("id") < num_flagged, lit(False), lit(False)]
    return spark.range(num_rows).select(flag_columns).toDF(*FLAGS)


def make_build(spark, base_dir, clean, flagged, **options):
    rows = [{"timestamp": str(n), "amount": str(n)} for n in range(clean)]
    rows += [{"timestamp": str(-1 - n), "amount": "none"} for n in range(flagged)]
    export_path = base_dir / "export.csv"
    export_path.write_text(make_csv_text(*rows))
    return Build(
        spark,
        CsvBronze(spark, str(export_path)),
        Outputs.under(f"{base_dir}/lake"),
        **options,
    )


@pytest.mark.parametrize(
    "query",
    [queries.gated_build, queries.gated_build_blocked, queries.gated_build_resume],
)
def test_query_matches_sql_definition(spark, data_dir, query):
    assert_matches_definition(spark, query, data_dir)


def test_saved_report_matches_sql_definition(spark, data_dir):
    report = queries.quality_gate(spark, data_dir)
    expected = run_sql(sql_definition("report_figures"), data_dir)
    assert_same_table(report.drop("generated_at", "band", "passed"), expected)
    ((generated_at, band, passed),) = collect_tuples(
        report, "generated_at", "band", "passed"
    )
    assert datetime.fromisoformat(generated_at).tzinfo is None
    assert (band, passed) == ("ok", True)


def test_empty_export_produces_failing_report(spark, empty_dir):
    report = queries.quality_gate(spark, empty_dir).drop("generated_at")
    assert collect_tuples(report) == [(*[0] * 7, *[None] * 5, False)]


def test_row_with_multiple_flags_counts_once_and_null_flags_conform(spark, tmp_path):
    multi_flag_row = {
        "dq_flag_amount": True,
        "dq_flag_risk_score": True,
        "dq_flag_region": None,
    }
    silver = make_silver_df(
        spark, multi_flag_row, {"dq_flag_amount": True}, {"dq_flag_amount": None}
    )
    report = gate.quality_report(silver, 7, generated_at=datetime(2025, 6, 1, 8, 30))
    path = tmp_path / "report.json"
    gate.save_report(report, path.as_uri())

    field_values = [
        "2025-06-01T08:30:00",
        7,
        3,
        4,
        2,
        1,
        0,
        2,
        33.33,
        66.67,
        100.0,
        33.33,
    ]
    expected = dict(zip(gate.REPORT_FIELDS, field_values, strict=True))
    assert path.read_text(encoding="utf-8") == json.dumps(expected, indent=2)
    assert collect_dicts(gate.read_report(spark, str(path))) == [expected]


@pytest.mark.parametrize(
    ("rows", "problems", "verdict"),
    [
        (4, 0, (100.0, "ok", True)),
        (100_000, 5_004, (95.0, "ok", True)),
        (100_000, 5_005, (95.0, "ok", True)),
        (100_000, 5_006, (94.99, "warning", False)),
        (10, 1, (90.0, "warning", False)),
        (10_000, 1_001, (89.99, "critical", False)),
        (0, 0, (None, None, False)),
    ],
)
def test_gate_result_uses_rounded_percentage(spark, rows, problems, verdict):
    report = gate.with_gate_result(
        gate.quality_report(make_flags_df(spark, rows, problems), rows)
    )
    assert collect_tuples(report, gate.OVERALL_CONFORMITY_FIELD, "band", "passed") == [
        verdict
    ]


def test_report_for_empty_input_fails_gate():
    with pytest.raises(gate.QualityGateFailed, match="unmeasurable"):
        gate.enforce_quality_gate({gate.OVERALL_CONFORMITY_FIELD: None})


def test_report_write_error_fails_job(spark, tmp_path):
    with pytest.raises(Py4JJavaError):
        gate.save_report(
            gate.quality_report(make_flags_df(spark, 1, 0), 1), str(tmp_path)
        )


def test_failed_gate_saves_new_report_and_preserves_previous_gold(spark, tmp_path):
    assert make_build(spark, tmp_path, clean=19, flagged=1).run() == list(STAGES)
    gold_mtimes = get_file_mtimes(tmp_path / "lake" / "gold")

    build = make_build(spark, tmp_path, clean=2, flagged=2)
    with pytest.raises(ValueError, match=r"50\.00%.*95\.00%"):
        build.run()
    assert spark.read.parquet(build.outputs.silver).count() == 4
    assert (
        gate.load_report(spark, build.outputs.report)[gate.OVERALL_CONFORMITY_FIELD]
        == 50.0
    )

    for options in ({"resume": True}, {"stages": ["top_receivers"]}):
        with pytest.raises(gate.QualityGateFailed):
            build.run(**options)
    assert get_file_mtimes(tmp_path / "lake" / "gold") == gold_mtimes


def test_failed_first_build_publishes_only_report(spark, tmp_path):
    build = make_build(spark, tmp_path, clean=19, flagged=1, minimum=95.01)
    with pytest.raises(gate.QualityGateFailed):
        build.run()
    assert (
        collect_tuples(read_published_metrics(spark, build.outputs), "output_name")
        == [("report",)] * 11
    )


def test_resume_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    build = make_build(spark, tmp_path, clean=5, flagged=0)
    build.run()
    metrics_before = read_published_metrics(spark, build.outputs).toArrow()
    mtimes_before = get_file_mtimes(tmp_path)
    assert build.run(resume=True) == []
    assert get_file_mtimes(tmp_path) == mtimes_before

    Path(build.outputs.top_receivers, "_SUCCESS").unlink()
    assert build.run(resume=True) == ["top_receivers"]

    # Simulate a report truncated by an interrupted write.
    Path(build.outputs.report).write_text('{"generated_at": ')
    assert build.run(resume=True) == list(STAGES[1:])

    build.run(stages=["silver"])
    assert build.run(resume=True) == list(STAGES[1:])
    assert_same_table(read_published_metrics(spark, build.outputs), metrics_before)


def test_stages_reject_missing_or_stale_upstream_outputs(spark, tmp_path):
    build = make_build(spark, tmp_path, clean=5, flagged=0)
    with pytest.raises(StageNotReady):
        build.run(stages=["report"])
    build.run(stages=["silver", "report"])
    build.run(stages=["silver"])
    with pytest.raises(StageNotReady):
        build.run(stages=["regional_risk"])

"""Plan checks: work stays in the JVM, scans are pruned and filtered, no whole-table single task."""

import pytest

from martkit.plans import changes, dump, mart, raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_has_no_python_udf(spark, tables):
    text = plan(mart.load_mart(spark, tables).rows)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_projection_reaches_the_scan(spark, tables):
    text = plan(raw.parse_packager_coordinates_job(spark, tables))
    assert "ReadSchema: struct<id:bigint,first_packaging_code_geo:string>" in text


def test_event_time_filter_is_pushed_down(spark, tables):
    text = plan(changes.state_as_of_job(spark, tables))
    segments = [part.split("]")[0] for part in text.split("PushedFilters: [")[1:]]
    assert any("updated_at" in seg for seg in segments)


def test_latest_versions_aggregate_partially(spark, tables):
    text = plan(dump.dump_latest_versions_job(spark, tables))
    assert "partial_max" in text and "Window" not in text


@pytest.mark.parametrize(
    "job",
    [
        dump.category_nutrient_profile_job,
        dump.category_quality_report_job,
        dump.packager_location_counts_job,
        dump.packaging_material_counts_job,
    ],
)
def test_dump_profiles_scan_once_and_only_what_they_need(spark, tables, job):
    text = plan(job(spark, tables))
    assert "ingredients_text" not in text and text.count("FileScan") == 1


def test_preview_is_a_top_k(spark, tables):
    assert "TakeOrderedAndProject" in plan(raw.preview_first_rows_job(spark, tables))


def test_dense_index_uses_no_global_window(spark, tables):
    assert "Window" not in plan(dump.dense_row_index_job(spark, tables))

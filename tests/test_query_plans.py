"""Tests for the physical plan properties that let jobs scale to large inputs."""

import re

import pytest

from tests.support import QUERIES

SHUFFLE_PATTERN = re.compile(r"(?<!Broadcast)Exchange .*ENSURE_REQUIREMENTS")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that gets a query's physical plan as text, or its final executed plan if ``run`` is set."""

    def explain(name, run=False):
        result_df = QUERIES[name](spark, str(awkward_dir))
        if run:
            result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "video_flatten",
        "playlist_video_ids",
        "quote_html_extract",
        "drop_invalid_ticks",
        "option_chain_scan",
    ],
)
def test_document_parsing_uses_no_shuffle_or_python_udf(plan_of, name):
    plan = plan_of(name)
    assert not SHUFFLE_PATTERN.search(plan)
    assert "Python" not in plan


def test_poll_outcome_shuffles_only_holidays(plan_of):
    (shuffle,) = SHUFFLE_PATTERN.findall(plan_of("poll_outcome"))
    assert "holiday_date" in shuffle


@pytest.mark.parametrize(
    "name", ["present_tick_guard", "playlist_detail_join", "put_call_ratio"]
)
def test_filters_do_not_reparse_documents(plan_of, name):
    filters = [line for line in plan_of(name).splitlines() if "- Filter" in line]
    assert filters and not any(
        re.search(r"\b(html|body|content)#", line) for line in filters
    )


@pytest.mark.parametrize(
    "name", ["daily_view_gains", "trending_titles", "history_append", "max_pain"]
)
def test_partial_deduplication_runs_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_scans_prune_columns_and_push_down_filters(plan_of):
    assert "tags#" not in plan_of("daily_view_gains")
    assert "html#" not in plan_of("trading_hours_filter")
    assert "GreaterThan(value,0.0)" in plan_of("tick_bars")


def test_scan_by_date_lists_only_matching_partition_files(spark, awkward_dir):
    input_files = QUERIES["table_scan_by_date"](spark, str(awkward_dir)).inputFiles()
    assert input_files and all(
        "extraction_date=2025-01-06" in path for path in input_files
    )


@pytest.mark.parametrize(
    "name", ["tick_ema", "price_spikes", "open_interest_changes", "upload_cadence"]
)
def test_two_pass_queries_scan_once_and_reuse_exchange(plan_of, name):
    plan = plan_of(name, run=True)
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan

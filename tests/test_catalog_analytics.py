"""Tests for catalog reports with no SQL reference result and for code paths specific to large inputs."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations
from random import Random

from snaptide import schemas
from snaptide.operators.catalog import audience
from snaptide.operators.catalog.guests import resolve_guests
from snaptide.operators.catalog.tags import find_top_cooccurring_tags
from snaptide.sources.datasets import load
from tests.support import (
    QUERIES,
    assert_approx_quantiles,
    assert_same_rows,
    create_df,
    run_reference_sql,
    to_tuples,
    write_datasets,
)


def test_approx_distinct_titles_are_within_five_percent(spark, any_dir):
    title_counts = defaultdict(Counter)
    for channel, _, title, _, _, _, category, _, _, day in run_reference_sql(
        any_dir, "_dated_rows"
    ):
        periods = {"day": day, "week": day - timedelta(days=day.weekday()), "all": None}
        for period in periods.items() if title is not None else ():
            title_counts[*period, category][channel, title] += 1

    actual = {
        row[:3]: row[3:]
        for row in to_tuples(QUERIES["approx_distinct_titles"](spark, str(any_dir)))
    }
    assert actual.keys() == title_counts.keys()
    for group, (row_count, estimate) in actual.items():
        assert row_count == title_counts[group].total()
        assert abs(estimate - len(title_counts[group])) <= max(
            2, 0.05 * len(title_counts[group])
        )


def test_title_sketches_are_accurate_at_high_cardinality(spark):
    titles_df = spark.range(600_000).selectExpr(
        "'c' AS channel_id",
        "string(id % 200000) AS title",
        "'22' AS category",
        "date_add(DATE '2025-01-06', int(id % 7)) AS extraction_date",
    )
    overall = (
        audience.distinct_titles(audience.title_sketches(titles_df))
        .filter("grain = 'all'")
        .first()
    )
    assert abs(overall.distinct_titles - 200_000) <= 10_000


def test_approx_view_quantiles_are_within_rank_error(spark, any_dir):
    views = defaultdict(list)
    for _, day, _, _, _, _, category, view_count, *_ in run_reference_sql(
        any_dir, "_readings"
    ):
        if view_count is not None:
            views[day, category].append(view_count)

    actual = {
        row[:2]: row[2:]
        for row in to_tuples(QUERIES["approx_view_quantiles"](spark, str(any_dir)))
    }
    assert actual.keys() == views.keys()
    for group, (title_count, *estimates, max_views) in actual.items():
        assert (title_count, max_views) == (len(views[group]), max(views[group]))
        assert_approx_quantiles(estimates, views[group], (0.5, 0.9, 0.99), 0.005)


def test_top_cooccurring_tags_are_exact_with_rare_tags_and_long_lists(spark):
    rng = Random(0)
    tag_lists = [
        sorted({f"t{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(8))})
        for _ in range(300)
    ]
    tag_lists += [sorted(f"t{number}" for number in range(400))] * 2
    pair_counts = Counter(pair for tags in tag_lists for pair in permutations(tags, 2))
    top_pairs = {}
    for (tag, other_tag), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        top_pairs.setdefault(tag, (tag, other_tag, count))
    assert_same_rows(
        find_top_cooccurring_tags(
            create_df(spark, "tags array<string>", zip(tag_lists)), slice_size=3
        ),
        top_pairs.values(),
    )


def test_resolve_guests_splits_restores_and_merges_names(spark):
    # All names are fictional.
    guests_by_title = {
        "Studio Talk #1 - Ann Lee-Roy & Al Beckwith": ["Ann Lee-Roy", "Al Beckwith"],
        "Cage Show #2 With Al Beckwith": ["Al Beckwith"],
        "STUDIO TALKS #3 \N{EN DASH}  ANN LEE ROY ": ["Ann Lee-Roy"],
        "Studio Talk #4 - Ann Lee": ["Ann Lee"],
        "studio talk #5 - Zoe Marchant\N{NO-BREAK SPACE}(Part 2)": ["Zoë Marchant"],
        **{
            f"Studio Talk #{number} - Zoë Marchant": ["Zoë Marchant"]
            for number in range(10, 15)
        },
        "Studio Talk #6 - Zoe Mrachant": ["Zoë Marchant"],
        "Studio Talk #7 - Tom Archer and Tim Archer": ["Tom Archer", "Tim Archer"],
        "Studio Talk #8": ["Eve North"],
        "Studio Talk - Watch Party - May 1": [],
        "Studio tour": [],
        None: [],
    }
    labels = {
        "Studio Talk #1 - Ann Lee-Roy & Al Beckwith": "Ann Lee",
        "Cage Show #2 With Al Beckwith": "Beckwith, Al",
        "Studio Talk #8": "North, Eve",
        "Studio Talk - Watch Party - May 1": "Watch Party",
        "Studio tour": "n/a",
        None: "-",
    }
    snapshots_df = create_df(
        spark,
        schemas.SNAPSHOT_ROWS,
        [("c", "f", title, *[None] * 6) for title in [*guests_by_title] * 2],
    )
    state_df = create_df(
        spark,
        schemas.CUMULATIVE,
        [("c", *label, *[None] * 7, date(2025, 1, 5)) for label in labels.items()],
    )

    episode_counts = Counter(
        name for names in guests_by_title.values() for name in names
    )
    expected = [
        (title, name, episode_counts[name])
        for title, names in guests_by_title.items()
        for name in names
    ]
    assert_same_rows(
        resolve_guests(snapshots_df, state_df).select(
            "title", "person_name", "episodes"
        ),
        expected,
    )


def test_every_numbered_episode_with_a_guest_resolves_to_a_person(spark, data_dir):
    resolved_df = QUERIES["guest_identity_resolution"](spark, str(data_dir))
    labelled_df = QUERIES["title_classification"](spark, str(data_dir)).filter(
        "guest_name NOT IN ('-', '', 'Watch Party')"
    )
    assert labelled_df.join(resolved_df, ["channel_id", "title"], "left_anti").isEmpty()

    names = [name for (name,) in resolved_df.select("person_name").distinct().collect()]
    assert all(re.fullmatch(r"\w+ \w+(-\w+)?", name) for name in names)
    assert len({name.casefold() for name in names}) == len(names)


def test_resolve_guests_handles_similar_names_suffixes_unnumbered_episodes_and_name_lengths(
    spark,
):
    # All names are fictional.
    long_name = "Maria " * 20 + "Stone"
    recurring_guests = ["Tom Archer", "Bo Lund", long_name]
    guests_by_title = {
        **{
            f"Studio Talk #{n} - Tom Archer, Bo Lund & {long_name}": recurring_guests
            for n in range(5)
        },
        "Studio Talk #7 - Tom Archer and Tim Archer": ["Tom Archer", "Tim Archer"],
        "Studio Talk #8 - Tim Archer": ["Tim Archer"],
        f"Studio Talk #9 - Bo Lnud & {long_name}s": ["Bo Lund", long_name],
        "Studio Talk #10 - Al Brown, Jr.": ["Al Brown, Jr."],
        "Studio Talk - Eve North": ["Eve North", "Eva North", "Eve North, Jr."],
    }
    credits = [("Studio Talk - Eve North", "North, Eve and Eva North & Eve North, Jr.")]
    credits += [("Studio Talk #10 - Al Brown, Jr.", "Al Brown")]
    titles_df = create_df(
        spark,
        "channel_id string, title string",
        [("c", title) for title in guests_by_title],
    )
    labels_df = create_df(
        spark, schemas.GUEST_LABELS, [(0, "c", *credit) for credit in credits]
    )

    episode_counts = Counter(
        name for names in guests_by_title.values() for name in names
    )
    expected = [
        (title, name, episode_counts[name])
        for title, names in guests_by_title.items()
        for name in names
    ]
    assert_same_rows(
        resolve_guests(titles_df, labels_df).select("title", "person_name", "episodes"),
        expected,
    )


def test_manual_credits_mostly_match_title_guests_without_duplicates(spark, data_dir):
    rows = QUERIES["guest_credit_resolution"](spark, str(data_dir)).collect()
    assert len({(row.channel_id, row.title, row.person_id) for row in rows}) == len(
        rows
    )
    titles_with_guests = {(row.channel_id, row.title) for row in rows if row.in_title}
    match_flags = [
        row.in_title
        for row in rows
        if row.in_label and (row.channel_id, row.title) in titles_with_guests
    ]
    assert sum(match_flags) >= 0.9 * len(match_flags) > 0


def test_publish_order_and_previous_snapshot_date_for_channel_without_state(
    spark, tmp_path
):
    videos = [
        ("b", 6, "only", "2020"),
        ("a", 5, "vanished", "2001"),
        ("a", 6, "undated", None),
    ]
    videos += [
        ("a", 6, "later", "2025-01-02T18:00:01Z"),
        ("a", 6, "sooner", "2025-01-02T18:00:00Z"),
    ]
    rows = [
        (channel, f"video_data_2025-01-0{day}.csv", *rest, *[None] * 5)
        for channel, day, *rest in videos
    ]
    state = [("a", "old", *[None] * 6, date(2024, 12, 1), None, date(2024, 12, 1))]
    data_dir = str(
        write_datasets(tmp_path, {"snapshot_rows": rows, "catalog_state": state})
    )

    titles = [
        row.title for row in QUERIES["order_by_publish"](spark, data_dir).collect()
    ]
    assert titles == ["sooner", "later", "undated", "vanished", "only"]
    previous_dates_df = QUERIES["previous_snapshot_date"](spark, data_dir)
    assert_same_rows(
        previous_dates_df, [("a", date(2024, 12, 1)), ("b", date(2025, 1, 5))]
    )

"""Tests for parsing raw lines. The malformed lines are synthetic test data."""

from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clickcast.distributed.frames import create_local_df
from clickcast.functions.draws import assign_fold, assign_split
from clickcast.functions.fields import (
    passes_fast_validation,
    parse_number,
    parse_timestamp,
)
from clickcast.layouts import BOOKING, CLICK, Layout
from clickcast.operators.lines import (
    limit_in_input_order,
    malformed_lines,
    to_typed_records,
    valid_examples,
)
from clickcast.sources.tables import LINES_SCHEMA
from tests import brute_force

NARROW_LAYOUT = Layout("narrow", ("note",), ("a", "b"), "label", ("extra",))
MINIMAL_LAYOUT = Layout("bare", (), ("a", "b"), "label")


def make_lines_df(spark, texts):
    return create_local_df(
        spark,
        [(i, "f.csv", i, None, text) for i, text in enumerate(texts, start=1)],
        LINES_SCHEMA,
    )


def assert_matches_reference_parser(spark, texts, layout):
    parsed = {
        row.line_no: (row.label, row.features)
        for row in valid_examples(make_lines_df(spark, texts), layout).collect()
    }
    for line_no, text in enumerate(texts, start=1):
        assert parsed.get(line_no) == brute_force.example(text, layout), repr(text)
    for row in (
        make_lines_df(spark, texts).filter(passes_fast_validation(layout)).collect()
    ):
        assert row.line_no in parsed, repr(row.line_text)


def test_click_and_booking_layouts_select_different_fields(spark):
    header = "c0,c1,c2,c3,c4,c5,c6,c7,c8"
    lines_df = make_lines_df(
        spark, [header, "1,a,b,c,7,1.5,?,1,0", header, "2,a,b,c,8,?,2.5,0,1"]
    )

    def parse_examples(layout):
        return [
            (row.features, row.label)
            for row in valid_examples(lines_df, layout.with_field_count(9)).collect()
        ]

    assert parse_examples(CLICK) == [([1.5, 0, 1], 0), ([0, 2.5, 0], 1)]
    assert parse_examples(BOOKING) == [([7, 1.5, 0], 1), ([8, 0, 2.5], 0)]


def test_layout_requires_at_least_one_feature():
    with pytest.raises(ValueError, match="no feature"):
        CLICK.with_field_count(6)


@pytest.mark.parametrize("ansi", [True, False])
def test_number_parsing_matches_reference_for_all_short_tokens(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    tokens = [
        "".join(chars)
        for length in range(5)
        for chars in product("-+1.e? ", repeat=length)
    ]
    tokens += [
        "NaN",
        "Infinity",
        "1d",
        "0x1p1",
        "\t1",
        "1\u2028",
        "٣",
        "9" * 400,
        "1e308",
        "1e309",
        "1e-400",
    ]
    assert_matches_reference_parser(
        spark, [f"x,{token},?,1,y" for token in tokens], NARROW_LAYOUT
    )
    assert_matches_reference_parser(
        spark, [f"?,?,{token}" for token in tokens], MINIMAL_LAYOUT
    )
    values = (
        make_lines_df(spark, tokens).select(parse_number(col("line_text"))).collect()
    )
    assert [row[0] for row in values] == [brute_force.number(token) for token in tokens]


def test_custom_missing_markers_match_whole_feature_fields_but_not_labels(spark):
    texts = list(
        map(
            ",".join,
            product(["NULL", "", "n.a", "?", "1", "nxa", "NULL1", " "], repeat=3),
        )
    )
    markers = ("NULL", "", "n.a")
    assert_matches_reference_parser(
        spark, texts, replace(MINIMAL_LAYOUT, also_missing=markers)
    )
    assert_matches_reference_parser(
        spark,
        [f",{text}," for text in texts],
        replace(NARROW_LAYOUT, also_missing=markers),
    )
    malformed_df = malformed_lines(
        make_lines_df(spark, ["1,1,1", "NULL,x,1", ",,NULL"]),
        replace(MINIMAL_LAYOUT, also_missing=markers),
    )
    assert sorted(malformed_df.select("reason", "field_text").collect()) == [
        ("bad_feature", "x"),
        ("bad_label", "NULL"),
    ]


def test_fast_validation_accepts_common_formats_but_not_potential_overflows(spark):
    def filter_fast_valid(texts, layout):
        return [
            row.line_text
            for row in make_lines_df(spark, texts)
            .filter(passes_fast_validation(layout))
            .collect()
        ]

    accepted = [
        "x,-1.5,?,0,y",
        ", .5 ,5.,1.0,",
        ",1.0E-5,2e+007,1.000e+00,",
        ",NULL,NULL,1,",
        f",{'9' * 200}e99,1,1,",
    ]
    rejected = [
        None,
        "",
        ",1e300,1,1,",
        ",1e999,1,1,",
        f",{'9' * 300}e99,1,1,",
        ",1,1,10,",
        ",1,1,1e1,",
        ",1,1,1",
    ]
    assert (
        filter_fast_valid(
            accepted + rejected, replace(NARROW_LAYOUT, also_missing=("NULL",))
        )
        == accepted
    )
    assert_matches_reference_parser(spark, accepted + rejected[1:], NARROW_LAYOUT)
    assert filter_fast_valid(
        [",2,2,0,", ",3,3,1,", ",0,2,1,"],
        replace(NARROW_LAYOUT, also_missing=("0", "3,3")),
    ) == [",0,2,1,"]
    wide_line = ",".join("1" * 20_000)
    assert filter_fast_valid([wide_line], CLICK.with_field_count(20_000)) == [wide_line]


FIELD = (
    st.sampled_from(["0", "1", "?"])
    | st.floats().map(repr)
    | st.text("01.e-+? \"'\\", max_size=4)
    | st.text()
)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(FIELD, min_size=3, max_size=6).map(",".join), min_size=20, max_size=60
    )
)
def test_arbitrary_lines_match_reference_parser(spark, texts):
    assert_matches_reference_parser(spark, texts, NARROW_LAYOUT)


def test_malformed_lines_report_first_error_and_exclude_headers(spark):
    header = "note,a,b,label,extra"
    texts = [
        header,
        "x,1,2,1,y",
        header,
        header.upper(),
        "",
        '"x,y",1,2,1,y',
        "x,,NULL,7,y",
        "x,1,2,?,y",
    ]
    malformed_df = malformed_lines(make_lines_df(spark, texts), NARROW_LAYOUT).select(
        "line_no", "reason", "field_no", "field_text"
    )
    assert sorted(malformed_df.collect()) == [
        (4, "bad_feature", 1, "A"),
        (5, "field_count", None, None),
        (6, "field_count", None, None),
        (7, "bad_feature", 1, ""),
        (8, "bad_label", 3, "?"),
    ]


def test_parse_timestamp_requires_valid_value_in_exact_format(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-09 24:00:00",
        "2024-03-09 17:05:60",
        "2024-3-9 17:05:00",
        "2024-03-09",
    ]
    invalid += [
        " 2024-03-09 17:05:00",
        "2024-03-09T17:05:00",
        "2024-03-09 17:05:00.0",
        "0000-01-01 00:00:00",
    ]
    rows = (
        make_lines_df(spark, ["2024-02-29 23:59:59", *invalid])
        .select(parse_timestamp(col("line_text")))
        .collect()
    )
    assert [row[0] for row in rows] == [datetime(2024, 2, 29, 23, 59, 59)] + [
        None
    ] * len(invalid)


def test_typed_records_use_null_for_missing_and_unparseable_values(spark):
    layout = Layout(
        "typed",
        ("search_id", "searched_at", "channel"),
        ("a", "b"),
        "booked",
        ("revenue",),
    )
    records_df = to_typed_records(
        make_lines_df(spark, ["7,2024-03-09 17:05:00,app,?,0,1,9.5", "x,?,,2,?,0.0,"]),
        layout,
    )
    assert records_df.columns == [
        "line_id",
        "file_name",
        "line_no",
        "landed_at",
        *layout.fields,
    ]
    assert [row[4:] for row in records_df.collect()] == [
        (7, datetime(2024, 3, 9, 17, 5), "app", None, 0.0, 1, "9.5"),
        (None, None, "", 2.0, None, 0, ""),
    ]


@pytest.mark.parametrize("count", [0, 1, 4095, 4096, 5001, 99_999])
def test_limit_orders_by_file_name_then_line_number(spark, count):
    ids_df = spark.range(15_000, numPartitions=4)
    lines_df = ids_df.selectExpr(
        "-id AS line_id", "'f' || id % 3 AS file_name", "1 + id div 3 AS line_no"
    )
    expected = [
        row.line_id for row in sorted(lines_df.collect(), key=lambda row: row[1:])
    ][:count]
    limited_df = limit_in_input_order(lines_df, count).select("seq_no", "line_id")
    assert sorted(limited_df.collect()) == list(enumerate(expected, 1))


@pytest.mark.parametrize(("count", "last"), [(700, 27_700), (4000, 29_999)])
def test_limit_scans_past_long_prefix_of_filtered_rows(spark, count, last):
    lines_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS line_id", "'f' AS file_name", "id AS line_no"
    )
    limited_df = limit_in_input_order(
        lines_df, count, lambda df: df.filter("line_no > 27000")
    )
    assert sorted(limited_df.select("seq_no", "line_no").collect()) == list(
        enumerate(range(27_001, last + 1), 1)
    )


def test_splits_and_folds_have_expected_proportions_and_ignore_partitioning(spark):
    def collect_assignments(df, seed=42):
        return sorted(
            df.select(
                "line_id", assign_split(seed=seed), assign_fold(5, seed=seed)
            ).collect()
        )

    ids_df = spark.range(20_000).toDF("line_id")
    assignments = collect_assignments(ids_df)
    assert assignments == collect_assignments(ids_df.repartition(7))
    assert assignments != collect_assignments(ids_df, seed=43)
    for (split, fraction), fold in product(
        {"train": 0.8, "validation": 0.1, "test": 0.1}.items(), range(5)
    ):
        expected = 20_000 * fraction / 5
        assert sum(row[1:] == (split, fold) for row in assignments) == pytest.approx(
            expected, abs=4 * expected**0.5
        )

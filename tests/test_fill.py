"""Random columns have the specified format and distribution, and depend only on the seed and the key."""

import re
import string

import pytest

from tablemimic.errors import UnknownName
from tablemimic.functions.strings import (
    ALPHABETS,
    TextSpec,
    get_alphabet,
    exclude_chars,
)
from tablemimic.operators import fill
from tablemimic.queries.fills import TEXT_PATTERNS, TEXT_SHAPES
from tests.support import (
    assert_matches_distribution,
    assert_uniform,
    compute_joint_weights,
    collect_sorted_rows,
    table,
)

PATTERNS = [
    *TEXT_PATTERNS.values(),
    r".+",
    r"A{3}",
    r"a*?b+?c?",
    r"[^a]\S\W[\d_-]",
    r"(a|bb|)(?:x(y|z){1,3}){2,4}",
    r"(?:([a-z]{2})-){1,3}\1",
    r"(?:(?P<d>\d)(?P=d)){3}",
    r"[α-ω]{40}'\\\$\{x\}",
    r"x{0}\d{20}z{150}",
    r"",
]


def collect_filled_columns(spark, fills, num_rows=20_000) -> dict[str, list]:
    return fill.fill_columns(spark.range(num_rows), ["id"], fills).toArrow().to_pydict()


def test_values_depend_only_on_seed_and_key(spark):
    fills = {
        "n": fill.uniform_integer(0, 10**9),
        "text": fill.text_from_pattern(r"\w{5,50}"),
    }
    baseline_rows = collect_sorted_rows(
        fill.fill_columns(spark.range(0, 200, 1, 1), ["id"], fills).where("id >= 100")
    )
    assert (
        collect_sorted_rows(
            fill.fill_columns(spark.range(100, 200).repartition(7), ["id"], fills)
        )
        == baseline_rows
    )
    assert not set(baseline_rows) & set(
        collect_sorted_rows(
            fill.fill_columns(spark.range(100, 200), ["id"], fills, seed=1)
        )
    )


def test_choices_match_weights_and_are_independent(spark):
    x_weights = {"a": 3, "b": 2, None: 1, "never": 0}
    y_weights = {1: 0.9, 0: 0.1}
    fills = {
        "x": fill.weighted_choice(x_weights),
        "y": fill.weighted_choice(y_weights),
        "z": fill.uniform_choice("aaabc"),
    }
    columns = collect_filled_columns(
        spark, fills | {"only": fill.weighted_choice({7: 1})}
    )
    assert_matches_distribution(
        zip(columns["x"], columns["y"]), compute_joint_weights(x_weights, y_weights)
    )
    assert_matches_distribution(
        zip(columns["x"], columns["x"][1:]), compute_joint_weights(x_weights, x_weights)
    )
    assert_uniform(columns["z"], "abc")
    assert set(columns["only"]) == {7}


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": 1, "b": -1}, {"a": float("nan")}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        fill.weighted_choice(weights)


def test_integers_include_both_bounds(spark):
    fills = {
        "fixed": fill.uniform_integer(-3, 3),
        "widest": fill.uniform_integer(-(2**31), 2**31 - 1),
        "by_row": fill.uniform_integer(0, "nullif(id % 4 - 1, 1)"),
    }
    columns = collect_filled_columns(spark, fills)
    assert_uniform(columns["fixed"], range(-3, 4))
    assert_uniform((value >> 30 for value in columns["widest"]), range(-2, 2))
    for remainder, expected_values in enumerate([[None], [0], [None], [0, 1, 2]]):
        assert_uniform(columns["by_row"][remainder::4], expected_values)


def test_fill_from_column_samples_distinct_values_uniformly(spark, any_size):
    source_df = table(spark, "v string", ["a"] * 50 + [*"bcdefg", "A", "", None])
    filled_df = fill.fill_from_column(spark.range(9_000), ["id"], "x", source_df, "v")
    assert_uniform(filled_df.toArrow()["x"].to_pylist(), [*"abcdefg", "A", ""])
    assert collect_sorted_rows(
        fill.fill_from_column(
            spark.range(1), ["id"], "x", source_df.where("v IS NULL"), "v"
        )
    ) == [(0, None)]


def test_text_lengths_chars_and_required_char_positions_are_uniform(spark):
    columns = collect_filled_columns(
        spark,
        {
            name: fill.text_from_shape(text_spec)
            for name, text_spec in TEXT_SHAPES.items()
        },
    )
    assert_uniform(map(len, columns["any_letters"]), range(1, 11))
    assert_uniform("".join(columns["any_letters"]), string.ascii_letters)
    for pos in range(8):
        assert_uniform((text[pos] for text in columns["eight_digits"]), string.digits)
    for pos in range(11):
        assert_uniform(
            (tuple(text[pos : pos + 2]) for text in columns["custom_code"]),
            compute_joint_weights(*[dict.fromkeys("acgt", 1)] * 2),
        )

    codes = columns["marked_code"]
    assert all(text.count("-") == text.count("#") == 1 for text in codes)
    assert_uniform(map(len, codes), range(5, 9))
    assert_uniform(
        re.sub("[-#]", "", "".join(codes)), exclude_chars(string.ascii_uppercase, "IO")
    )
    position_pairs = [(a, b) for a in range(6) for b in range(6) if a != b]
    assert_uniform(
        ((text.index("-"), text.index("#")) for text in codes if len(text) == 6),
        position_pairs,
    )


def test_every_named_alphabet_is_sampled_uniformly(spark):
    columns = collect_filled_columns(
        spark,
        {
            name: fill.text_from_shape(TextSpec(get_alphabet(name), 0, 60))
            for name in ALPHABETS
        },
        1000,
    )
    for name, alphabet in ALPHABETS.items():
        assert_uniform("".join(columns[name]), alphabet)
        assert {0, 60} <= set(map(len, columns[name])) <= set(range(61))


def test_rejects_unknown_alphabet_and_invalid_text_specs():
    with pytest.raises(UnknownName):
        get_alphabet("runes")
    for kwargs in (
        {"min_length": 11},
        {"max_length": 1, "include": "ab"},
        {"exclude": "x"},
    ):
        with pytest.raises(ValueError):
            TextSpec("x", **kwargs)


def test_generated_text_fully_matches_pattern(spark):
    columns = collect_filled_columns(
        spark,
        {
            f"p{i}": fill.text_from_pattern(pattern)
            for i, pattern in enumerate(PATTERNS)
        },
        2000,
    )
    for i, pattern in enumerate(PATTERNS):
        regex = re.compile(pattern.replace("(?=bar)", "bar"), re.ASCII)
        assert [text for text in columns[f"p{i}"] if not regex.fullmatch(text)] == []


def test_pattern_choices_are_uniform(spark):
    columns = collect_filled_columns(
        spark,
        {
            name: fill.text_from_pattern(pattern)
            for name, pattern in TEXT_PATTERNS.items()
        },
    )
    expected_formats = [
        (branch, num_digits) for branch in ("AB", "CDE") for num_digits in (2, 3, 4)
    ]
    assert_uniform(
        (
            (text.split("-")[0], len(text.split("-")[1]))
            for text in columns["branch_code"]
        ),
        expected_formats,
    )
    assert_uniform(
        (text[0] for text in columns["class_code"]),
        exclude_chars(string.printable, "AEIOU"),
    )
    assert_uniform(
        (text[3] for text in columns["class_code"]),
        exclude_chars(string.printable, string.digits),
    )
    assert_uniform(map(len, columns["repeat_code"]), range(4, 105))
    assert_uniform("".join(columns["free_text"]), exclude_chars(string.printable, "\n"))
    for pos in range(4, 32):
        assert_uniform(
            (text[pos] for text in columns["mock_id"]),
            string.ascii_letters + string.digits,
        )


@pytest.mark.parametrize(
    "pattern", [r"foo(?!bar)", r"(a)?\1", r"(?:(a)|b)\1", r"(a)(?(1)b|c)", r"[^\s\S]"]
)
def test_rejects_unsupported_patterns(spark, pattern):
    with pytest.raises(ValueError, match="cannot generate"):
        collect_filled_columns(spark, {"x": fill.text_from_pattern(pattern)}, 1)


def test_preserves_compiled_pattern_flags(spark):
    pattern = re.compile(r"[A-C]{2} \d  # two letters and a digit", re.VERBOSE)
    filled_df = fill.fill_columns(
        spark.range(20), ["id"], {"code": fill.text_from_pattern(pattern)}
    )
    assert all(pattern.fullmatch(row.code) for row in filled_df.collect())

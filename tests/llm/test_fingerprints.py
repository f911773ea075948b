import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from foldspar.llm.fingerprints import (
    compare,
    edit_distance,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    make_edge_case_documents,
    sorted_id_text_pairs,
    generate_text,
)


def fingerprint_text(text):
    return fingerprint(np.frombuffer(text.encode(), np.uint8))


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + 2 * (left_char != right_char),
                )
            )
    assert edit_distance(left, right) == row[-1]


def test_similarity_decreases_with_more_edits():
    def mean_similarity(mutate):
        texts = [generate_text(seed, 150 + 37 * seed) for seed in range(60)]
        return np.mean(
            [
                compare(fingerprint_text(text), fingerprint_text(mutate(text)))
                for text in texts
            ]
        )

    unrelated = generate_text(1000, 3000)
    prefixed_score = mean_similarity(lambda text: f"A new opening. {text}")
    edited_score = mean_similarity(lambda text: replace_random_words(text, 0, 10))
    spliced_score = mean_similarity(
        lambda text: text[: len(text) // 2] + unrelated[: len(text) // 2]
    )
    assert prefixed_score > 0.9 > edited_score > 0.7 and 0.6 > spliced_score > 0.45
    assert mean_similarity(lambda text: unrelated[: len(text)]) == 0


def test_only_equal_or_double_block_sizes_are_compared():
    assert compare("6:abcdefgh:stuvwxyz", "12:stuvwxyA:klmn") == 7 / 8
    assert compare("12:stuvwxyA:klmn", "6:abcdefgh:stuvwxyz") == 7 / 8
    assert compare("6:abcdefgh:abcdefgh", "24:abcdefgh:abcdefgh") == 0


def test_fingerprints_have_bounded_length_and_detect_suffix_changes():
    for text in [
        generate_text(1, 50_000),
        *(f"{seed} " * 20_000 for seed in range(40)),
    ]:
        fingerprints = {
            fingerprint_text(text + suffix)
            for suffix in ("one", "two", "three", "four")
        }
        assert len(fingerprints) > 1 and max(map(len, fingerprints)) < 530


def test_edge_case_rows_and_column_name_collisions(spark):
    result = with_fingerprints(
        make_edge_case_documents(spark, ["fingerprint"])
    ).withColumns(
        {
            "to_itself": fingerprint_similarity(spark, "fingerprint", "fingerprint"),
            "to_null": fingerprint_similarity(
                spark, "fingerprint", lit(None).cast("string")
            ),
        }
    )
    rows = collect_and_check_passthrough(result)
    assert (
        sorted_id_text_pairs(rows) == sorted(EDGE_CASE_ROWS, key=repr)
        and fingerprint_text("") == "3::"
    )
    assert all(
        row["fingerprint"] == fingerprint_text(row["text"] or "") for row in rows
    )
    assert {(row["to_itself"], row["to_null"]) for row in rows} == {(1, None)}


def test_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []

import random

import pytest

from foldspar.llm import queries
from foldspar.llm.chosen_paths import PathSearchParams
from foldspar.llm.components import connected_components
from foldspar.llm.corpus import working_tables
from foldspar.llm.near_duplicates import drop_near_duplicates, jaccard_join
from foldspar.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_tables_equal, run_sql


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force(rows, threshold=0.8):
    """Yield (doc_id, class_id, n_links) for each row using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        {
            i
            for i, right in enumerate(shingle_sets)
            if len(left & right) / len(left | right) >= threshold
        }
        for left in shingle_sets
    ]
    for (doc_id, _), neighbors in zip(rows, adjacency):
        visited, frontier = set(), neighbors
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[i] for i in frontier)) - visited
        member_ids = [rows[i][0] for i in visited if rows[i][0] is not None]
        yield doc_id, min(member_ids, default=None), len(neighbors) - 1


def assert_matches_brute_force(result, rows, threshold=0.8):
    actual = [(row["doc_id"], row["class_id"], row["n_links"]) for row in result]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, threshold), key=repr)


def make_mixed_corpus():
    base_text = generate_text(1, 150)
    template = generate_text(2, 60)
    chain_words = generate_text(3, 400).split(" ")
    texts = [replace_random_words(base_text, i, i % 4) for i in range(90)]
    texts += [f"{template} {generate_text(100 + i, 8 + i % 25)}" for i in range(150)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [generate_text(300 + i, 50) for i in range(40)] + [
        base_text.upper(),
        "a b",
        "A  b",
        "a b c",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "search, block_sets",
    [
        (PathSearchParams(), 2048),
        (PathSearchParams(small_bucket=4, task_sets=60), 16),
        (PathSearchParams(threshold=0.45), 64),
    ],
    ids=["usual", "split by Spark and tiled", "low threshold"],
)
def test_classes_and_links_match_brute_force(spark, search, block_sets):
    texts = make_mixed_corpus()
    result = jaccard_join(documents(spark, texts), search, block_sets=block_sets)
    rows = list(enumerate(texts))
    assert_matches_brute_force(result.toArrow().to_pylist(), rows, search.threshold)


def test_meets_recall_at_threshold_without_false_positives(spark):
    texts = []
    for pair_id in range(600):
        words = [f"w{pair_id}x{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[: 84 if pair_id < 400 else 83])]
    linked_ids = (
        jaccard_join(documents(spark, texts)).where("n_links = 1").toPandas().doc_id
    )
    assert max(linked_ids) < 800 and len(linked_ids) >= 0.99 * 800


def test_run_count_increases_with_path_depth_and_recall():
    assert (
        PathSearchParams(recall=0.9).runs_for(4)
        < PathSearchParams().runs_for(4)
        < PathSearchParams().runs_for(12)
    )
    assert PathSearchParams(threshold=1).runs_for(12) == 1


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, node) for node in range(200, 300)),
        (7, 7),
        (500, 500),
    ]
    with working_tables(spark) as store:
        roots = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), store
        ).collect()
    expected = [(node, 0) for node in range(100)] + [
        (node, 200) for node in [*range(200, 300), 999]
    ]
    assert sorted(map(tuple, roots)) == expected


def test_edge_case_rows_and_column_name_collisions(spark):
    docs = make_edge_case_documents(
        spark, ["class_id", "n_links", "quick_hash", "leads"]
    )
    assert_matches_brute_force(
        collect_and_check_passthrough(jaccard_join(docs)), EDGE_CASE_ROWS
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    ids = sorted(
        (row["doc_id"] for row in collect_and_check_passthrough(deduped_df)), key=repr
    )
    assert ids == sorted([1, 4, 5, 5, None, -(2**62), 2**62], key=repr)


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_near_duplicate_query_matches_reference_sql(spark, sf_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_CLASSES_SQL, sf_dir)
    assert_tables_equal(
        queries.near_duplicate_classes(spark, sf_dir).toArrow(), expected
    )

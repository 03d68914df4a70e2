"""Test the Jaccard similarity join and connected components against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from forecourt.llm.components import connected_components
from forecourt.llm.jaccard import drop_near_duplicates, link_similar
from forecourt.llm.prefixes import choose_prefix_length
from tests.building import to_multiset, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    make_documents_df,
    collect_sorted,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(texts, width, similarity):
    sets = [shingles(text, width) for text in texts]
    component_ids, link_counts = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(similarity)) * len(
            sets[a] | sets[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return list(zip(map(len, sets), component_ids, link_counts))


def make_near_duplicate_texts():
    """Generate edge cases, a chain of edits, small clusters and one cluster with over a third of the rows."""
    rng = random.Random(2)
    chain = [generate_text("chain", 100)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], f"step{step}", 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two words",
        "two  words\n",
        "É",
        "é",
        *chain,
    ]
    texts += [
        mutate_text(generate_text("large", 90), i, rng.randrange(5)) for i in range(170)
    ]
    texts += [
        mutate_text(generate_text(i % 20, 20 + 9 * (i % 20)), -i, rng.randrange(3))
        for i in range(80)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "similarity", "sizing"),
    [
        (3, 0.9, {}),
        (5, 0.8, {"shard_bytes": 9000, "list_length": 3, "band_sets": 25}),
        (1, 0.5, {"list_length": 1000}),
        (2, 1.0, {}),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, similarity, sizing
):
    monkeypatch.setattr("forecourt.llm.shards.MAX_FAN_OUT", 6)
    texts = make_near_duplicate_texts()
    actual = collect_sorted(
        link_similar(make_documents_df(spark, texts), width, similarity, **sizing)
    )
    expected = cluster_by_brute_force(texts, width, similarity)
    assert [
        (row.n_shingles, row.component_id, row.n_links) for row in actual
    ] == expected


@pytest.mark.parametrize("sizing", [{}, {"list_length": 3, "band_sets": 25}])
def test_deduplication_keeps_lowest_doc_id_per_component(spark, sizing):
    texts = make_near_duplicate_texts()
    expected_ids = {
        component_id for _, component_id, _ in cluster_by_brute_force(texts, 5, 0.8)
    }
    actual = collect_sorted(
        drop_near_duplicates(make_documents_df(spark, texts), **sizing)
    )
    assert [row.doc_id for row in actual] == sorted(expected_ids)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        "k l m n o p q r",
        "k l m n o p q r s",
    ]
    assert [
        row.component_id
        for row in collect_sorted(link_similar(make_documents_df(spark, texts), 1, 0.9))
    ] == [0, 0, 2, 3]


def test_texts_with_identical_shared_shingles_cluster_only_when_linked(spark):
    texts = [f"{generate_text(1, 9)} {suffix}" for suffix in "ab"] + [
        f"{generate_text(2, 9)} {suffix}" for suffix in ("c", "d", "")
    ]
    actual = collect_sorted(link_similar(make_documents_df(spark, texts), 1, 0.9))
    assert [(row.component_id, row.n_links) for row in actual] == [
        (0, 0),
        (1, 0),
        (2, 1),
        (2, 1),
        (2, 2),
    ]


def test_null_and_duplicate_ids_do_not_merge_components_or_hide_duplicates(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (2, "b"),
            (None, "b"),
            (None, "c"),
            (3, ""),
            (4, ""),
        ],
    )
    assert rows_of(drop_near_duplicates(docs)) == to_multiset(
        (1, "a"), (1, "b"), (None, "c"), (3, ""), (4, "")
    )
    assert rows_of(
        link_similar(docs), "text", "component_id", "n_links"
    ) == to_multiset(
        *[("a", 1, 1)] * 2, *[("b", 1, 2)] * 3, ("c", None, 0), ("", 3, 0), ("", 4, 0)
    )


def test_prefix_extends_over_rare_tokens_only():
    assert choose_prefix_length(np.full(200, 3.0), needed=180) > 21
    assert choose_prefix_length(np.repeat([3.0, 1e6], [21, 179]), needed=180) == 21
    assert choose_prefix_length(np.array([5.0]), needed=1) == 1


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    edges = [
        *pairwise(range(300)),
        *[(1000, leaf) for leaf in range(1001, 1300)],
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert roots == {
        node: roots[node // 1000 * 1000] for node in [*range(300), *range(1000, 1300)]
    }
    assert roots[0] != roots[1000]


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [(None, "a")] * 1000 + [(1, "b")])
    )
    deduplicated_df.explain()
    _, _, join_subplan = capsys.readouterr().out.partition("LeftSemi")
    assert "partial_first(text" in join_subplan
    assert rows_of(deduplicated_df) == to_multiset((None, "a"), (1, "b"))

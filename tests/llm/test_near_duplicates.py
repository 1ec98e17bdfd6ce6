"""Near-duplicate groups against comparing every pair of documents."""

from __future__ import annotations

from paddock.llm.components import connected_components
from paddock.llm.near_duplicates import near_duplicates
from tests.llm.corpora import corpus, empty, frame, words_of


def _shingles(text, width):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = words_of(text)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def _by_all_pairs(rows, width, percent):
    sets = {row[0]: _shingles(row[1], width) for row in rows}
    group = {i: i for i in sets}
    for a, one in sets.items():
        for b, other in sets.items():
            if a < b and one and other and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    rows = corpus()
    for width, percent in ((3, 85), (5, 80)):
        found = near_duplicates(frame(spark, rows), width, percent)
        assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        assert {tuple(r) for r in found.collect()} == _by_all_pairs(rows, width, percent)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a b c d", None, None, 7)] * 2 + [(None, "a b c d", None, None, 7), (2, "A B C D", None, None, 7)]
    found = sorted(map(tuple, near_duplicates(frame(spark, rows), 3, 85).collect()), key=str)
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 2, None, True)]
    assert near_duplicates(empty(spark)).count() == 0


def test_pairs_within_a_large_group_on_one_template(spark):
    """Made-up texts, all 80 percent alike; each is 86 percent like one other."""
    template = " ".join(f"t{i}" for i in range(178))
    rows = []
    for i in range(1000):
        shared, own = (" ".join(f"{kind}{j}" for j in range(n)) for kind, n in ((f"p{i // 2}x", 7), (f"o{i}x", 15)))
        rows.append((i, f"{template} {shared} {own}", None, None, 1))
    found = near_duplicates(frame(spark, rows), shingle_words=1, min_percent=85).collect()
    assert len(found) == 1000
    assert sum(r.component_id != r.doc_id // 2 * 2 for r in found) == 0


def test_rows_stay_single_without_any_link(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words + [f"own{i}x{j}" for j in range(15)]), None, None, 1) for i in range(5)]
    found = near_duplicates(frame(spark, rows), shingle_words=1, min_percent=85).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, i) for i in range(5)]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 900)], "a long, b long")
    found = {tuple(r) for r in connected_components(links).collect()}
    assert found == {(i, 0) for i in range(301)} | {(900, 900), (1000, 900)}

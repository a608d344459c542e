"""Near copies, repeated passages and benchmark leaks against brute force, with odd rows."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from choicelab.llm import components
from choicelab.llm.benchmark_leaks import RADIUS, SIMILARITY, build_index, find_leaks, fingerprint, leaks_in, within_radius, without_leaks
from choicelab.llm.components import connected_components
from choicelab.llm.near_copies import BLOCK, _link_block, group_near_copies
from choicelab.llm.repeated_passages import GROUP, LENGTH, remove_repeats
from choicelab.llm.signature_tree import Groups, build_tree, join_trees

from .made_up import ODD_TEXTS, text, words

DOCS = "doc_id long, text string, id long, family string"


def frame(spark, texts, first=0):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(first + i, t, 7, "x") for i, t in enumerate(texts)], DOCS)


def edited(own: list[str], places: list[int], mark: str) -> str:
    return " ".join(f"{mark}{i}" if i in places else w for i, w in enumerate(own))


def runs(t: str | None) -> set[tuple[str, ...]]:
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def brute_groups(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [runs(t) for t in texts]
    groups = Groups(list(range(len(texts))))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                groups.join(i, j)
    return [(len(s), groups.find(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("at_once", [1 << 21, 60, 0])
def test_components_of_chains_and_stars(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "AT_ONCE", at_once)
    edges = [(i + 1, i) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("count", [1, 9, 65])
def test_signature_tree_finds_every_link(count):
    rng = np.random.default_rng(count)
    sets = []
    for i in range(count):
        if sets and i % 3:
            old = sets[int(rng.integers(len(sets)))]
            gone = rng.random(len(old)) < 0.1
            sets.append(np.unique(np.concatenate([old[~gone], rng.integers(0, 1 << 63, gone.sum() + 1).astype(np.uint64)])))
        else:
            sets.append(np.unique(rng.integers(0, 1 << 63, int(rng.integers(1, 60))).astype(np.uint64)))
    found, want = Groups(list(range(count))), Groups(list(range(count)))
    tree = build_tree(sets, list(range(count)))
    join_trees(tree, tree, sets, found)
    for i in range(count):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                want.join(i, j)
    assert [found.find(i) for i in range(count)] == [want.find(i) for i in range(count)]


def test_near_copies_equal_brute_force(spark):
    long, short = words(120, 1), words(9, 2)
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    texts += [edited(long, list(range(0, 10 * k, 10)), f"v{k}x") for k in range(6)]
    texts += [edited(short, [k], "w") for k in range(9)] + [" ".join(short).upper(), "  ".join(short)]
    texts += [edited(words(60, 3 + k % 7), [k], "y") for k in range(40)]
    texts += ["one two three", "one  two\tthree", "one two four"]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_groups(texts)
    assert group_near_copies(frame(spark, [])).count() == 0


def test_near_copies_of_repeated_and_missing_keys(spark):
    own = words(30, 4)
    rows = [(1, text(30, 4)), (1, text(30, 4)), (2, edited(own, [0], "z")), (3, text(30, 5)), (3, text(30, 5)), (None, text(30, 6)), (None, text(30, 4)), (4, None), (4, None)]
    got = [tuple(r) for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(1, 26, 1), (1, 26, 1), (2, 26, 1), (3, 26, 3), (3, 26, 3), (None, 26, None), (None, 26, 1), (4, 0, 4), (4, 0, 4)], key=str)


def test_near_copies_of_a_crowded_family(spark):
    """More near copies of one text than a block takes, and some that link only to each other."""
    base = words(100, 5)
    texts = [edited(base, [i % 100], f"e{i}x") for i in range(2 * BLOCK + 20)]
    far = edited(base, list(range(0, 100, 25)), "far").split()
    texts += [edited(far, [i + 1], f"f{i}x") for i in range(5)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_groups(texts)


def test_near_copies_around_a_common_passage(spark):
    """Pairs that consist mostly of a passage which many longer documents hold too."""
    common, texts = [words(34, 900 + k) for k in range(6)], []
    for i in range(900):
        texts.append(" ".join([*words(20 + i % 50, 1000 + i), *common[i % 6], *words(30, 3000 + i)]))
    for i, own in enumerate(common):
        texts += [" ".join([*own, *words(2, 5000 + i)]), " ".join([*own, *words(2, 6000 + i)])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(frame(spark, texts)).collect()}
    want = brute_groups(texts)
    assert sum(component != i for i, (_, component) in enumerate(want)) == 6
    assert [got[i] for i in range(len(texts))] == want


def test_blocks_agree_on_the_main_group_in_any_order():
    """Two groups of equal size, whose rows come in another order to another task."""
    runs = {1: [1, 2, 3], 9: [1, 2, 3], 4: [5, 6, 7], 5: [5, 6, 7]}
    for order in ([1, 9, 4, 5], [9, 1, 5, 4], [4, 5, 9, 1], [5, 9, 4, 1]):
        rows = pa.table({"id": order, "runs": pa.array([runs[i] for i in order], pa.list_(pa.int64())), "component": order, "side": [0] * 4})
        ties = _link_block(rows).to_pylist()
        assert {r["a"] for r in ties if r["main"]} == {1, 9}


def brute_cut(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - LENGTH + 1):
            seen[d[i : i + LENGTH]] = seen.get(d[i : i + LENGTH], 0) + 1
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def cut(docs):
    rows = remove_repeats(docs).collect()
    got = {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in rows}
    return [got[i] for i in range(len(rows))]


def test_repeats_equal_brute_force(spark):
    shared, other = text(110, 1), text(150, 2)
    texts = [None, "", "short", "a" * 399, "b" * 400, "c" * 401, "ab" * 700, "é" * 500]
    texts += [f"{text(40, 10 + i)} {shared} {text(30, 20 + i)}" for i in range(6)]
    texts += [f"{text(20, 30)}{other[:500]}", f"{text(5, 31)}{other[50:]}", f"{other[:449]}!{other[450:]}", f"{shared}{shared}"]
    texts += [other[: LENGTH - 1], f"x{other[100:100 + LENGTH]}y"]
    assert cut(frame(spark, texts)) == brute_cut(texts)
    assert remove_repeats(frame(spark, [])).count() == 0


def test_repeats_around_a_crowded_anchor(spark):
    """One passage with more different surroundings than a task compares at once."""
    passage = text(90, 3)[:LENGTH + 30]
    texts = [f"{text(12, 100 + i)}{passage}{text(12, 2000 + i)}" for i in range(GROUP + 80)]
    texts += [texts[5][40:] + "tail", f"head{texts[6][:-30]}"]
    assert cut(frame(spark, texts)) == brute_cut(texts)


def test_repeats_are_found_when_joins_change_while_running(spark):
    """Spark plans to sort and merge, then broadcasts the smaller side and reads the other as its tasks wrote it."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "8k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "16k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    texts = [f"{text(20, 1000 + i)} {text(110, 5000 + i % 40)} {text(20, 20000 + i)}" for i in range(120)]
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert cut(frame(spark, texts).repartition(8)) == brute_cut(texts)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_leaks_found_in_place(spark):
    items = [text(30, 71), text(45, 2), text(30, 71), "too short", None, "", text(5, 9)]
    benchmark = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(items)], "item_id long, text string, similarity double")
    other = items[1].split()
    texts = [*ODD_TEXTS, f"{text(50, 3)} {items[0].upper()} {text(9, 4)}", items[1], edited(other, [0], "z"), edited(other, [9, 20, 30], "z"), "too short", f"{items[6]}\n{items[6]}"]
    docs = frame(spark, texts)
    got = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.first_word) for r in find_leaks(docs, benchmark).collect()}
    n = len(ODD_TEXTS)
    assert got == {(n, 0): (1.0, 50), (n, 2): (1.0, 50), (n + 1, 1): (1.0, 0), (n + 2, 1): (round(40 / 42, 3), 0), (n + 5, 6): (1.0, 0)}
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {*range(n), n + 3, n + 4}
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_of_items_that_repeat_or_share_text(spark):
    """One changed word counts alike whether an item's text is in the benchmark once, twice or in part."""
    once, twice, start = words(60, 81), words(60, 82), words(30, 83)
    parted = [*start, *words(30, 84)]
    items = [once, twice, twice, parted, [*start, *words(30, 85)]]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    docs = frame(spark, [edited(once, [20], "z"), edited(twice, [20], "z"), edited(parted, [10], "z")])
    got = {(r.doc_id, r.item_id): round(r.similarity, 3) for r in find_leaks(docs, benchmark).collect()}
    assert got == {(0, 0): round(51 / 61, 3), (1, 1): round(51 / 61, 3), (1, 2): round(51 / 61, 3), (2, 3): round((56 - 13 - 2.5) / (56 - 13 + 2.5), 3)}


def test_index_returns_all_fingerprints_within_the_radius():
    import pyarrow as pa

    index = build_index(list(range(300)), pa.array([text(12, i) for i in range(300)]))
    rng = np.random.default_rng(3)
    for item in index.items[::30]:
        near = item.fingerprint ^ sum(1 << int(i) for i in rng.choice(64, 12, replace=False))
        want = {i for i, x in enumerate(index.items) if (x.fingerprint ^ near).bit_count() <= RADIUS}
        assert set(within_radius(near, index)) == want
    assert fingerprint(np.array([5, 5, 2], dtype=np.uint64)) == 5


def test_leaks_close_to_the_limit_are_all_found():
    items = [words(60, 7000 + i) for i in range(400)]
    index = build_index(list(range(400)), pa.array([" ".join(t) for t in items]))
    texts = pa.array([edited(t, [20, 21], "z") for t in items])
    assert {(row, item) for row, item, _, _ in leaks_in(texts, index, SIMILARITY)} == {(i, i) for i in range(400)}

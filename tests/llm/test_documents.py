"""Operators on documents against brute-force versions, on invented texts with odd rows."""

import hashlib
import random
from collections import Counter

import pytest

from pitwall.llm import mixing, near_duplicates, quality, repeated_passages, text_stats

SCHEMA = "doc_id long, text string, lang string, source string"


def invented_texts(seed, n=60):
    """Made-up word sequences with copies, near copies and shared passages, and odd texts."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    shared = draw.choices(words, k=30)
    texts = []
    for _ in range(n):
        kind, own = draw.random(), draw.choices(words, k=draw.randrange(1, 120))
        if texts and kind < 0.3:
            own = (draw.choice(texts) or "").split() or own
            for _ in range(draw.randrange(4)):
                own[draw.randrange(len(own))] = draw.choice(words)
        elif kind < 0.5:
            own = own[:50] + shared + own[50:]
        texts.append(" ".join(own))
    return [*texts, texts[0], None, "", "  \n", "One two", "one TWO", "Ünï " * 70]


@pytest.fixture(scope="module")
def texts():
    return invented_texts(5)


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", f"s{k % 3}") for k, t in enumerate(texts)], SCHEMA)


def test_text_counts(documents, texts):
    rows = {r.doc_id: r for r in text_stats.with_counts(documents, keep_text=False).collect()}
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        assert (rows[k].n_words, rows[k].n_repeat_words) == (len(words), len(inside))
        assert rows[k].word_chars == sum(len(w.decode()) for w in words)


def test_repeated_lines_and_symbols(spark):
    frame = spark.createDataFrame([(1, "a\nb\na\n\n\na \n#$x\n#$x"), (2, "a")], "id long, text string")
    rows = text_stats.with_counts(frame).orderBy("id").collect()
    assert [(r.n_dup_lines, r.n_symbols) for r in rows] == [(2, 4), (0, 0)]


def test_quality_rules_reject_texts_unlike_their_group(spark):
    draw = random.Random(1)
    plain = [" ".join("abcde"[: draw.randrange(2, 6)] + str(draw.randrange(999)) for _ in range(90)) for _ in range(300)]
    junk = [" ".join(f"{w}###" for w in plain[k].split()) for k in range(20)]
    rows = [(k, t, "en", None) for k, t in enumerate([*plain, *junk, "too short", None])]
    counted = text_stats.with_counts(spark.createDataFrame(rows, SCHEMA), keep_text=False)
    judged = {r.doc_id: r for r in quality.judge(counted, quality.group_estimates(counted)).collect()}
    assert all(judged[k].kept for k in range(300))
    assert not any(judged[k].kept or judged[k].base_failed for k in range(300, 320))
    assert judged[320].base_failed and judged[321].base_failed and not judged[321].kept


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicates(documents, size=3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))
    }


def test_repeated_passages_equal_a_plain_search(documents, texts):
    size, seen = 20, {}
    rows = {r.doc_id: r for r in repeated_passages.without_repeated_passages(documents, size=size).collect()}
    for k, text in enumerate(texts):
        words, removed = (text or "").split(), set()
        for i in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[i : i + size]), k) < k:
                removed.update(range(i, i + size))
        assert rows[k].n_removed == len(removed) == sum(r.end - r.start for r in rows[k].removed)
        assert rows[k].kept_text == " ".join(w for i, w in enumerate(words) if i not in removed)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    draw = random.Random(2)
    rows = [(k, "w " * draw.randrange(1, 300), "en", draw.choice(["a", "b", "c", None])) for k in range(400)]
    rows += [(900, None, "en", "a"), (901, "", "en", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(frame).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mixing.mix(frame.repartition(7)).collect()))
    taken, target, size = Counter(), {}, {}
    for r in mixed:
        taken[r.source] += r.size * r.copies
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.copies in (0, 1, 2)
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] and target[s] <= 2 * size[s] for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    again = Counter(r.doc_id for r in mixing.repeat_by_mix(frame).collect())
    assert again == Counter({r.doc_id: r.copies for r in mixed if r.copies})


def test_texts_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(f"t{k}x{n}" for n in range(40)) for k in range(12)]
    ids = [None, None, None, 3, 3, 5, 6, 7, 8, 9, 10, 11]
    rows = [(i, t, "en", "web") for i, t in zip(ids, texts)]
    copies = [(None, texts[5], "en", "web"), (4, texts[0], "en", "web"), (1, texts[11], "en", "web"), rows[3]]
    frame = spark.createDataFrame(rows + copies, SCHEMA)
    kept = near_duplicates.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    expected = dict(zip(texts, ids)) | {texts[0]: 4, texts[11]: 1}
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted(expected.items())
    # One source is taken one and a half times, so every text comes once or twice.
    mixed = Counter(r.text for r in mixing.repeat_by_mix(spark.createDataFrame(rows, SCHEMA)).collect())
    assert set(mixed) == set(texts) and set(mixed.values()) == {1, 2} and mixed.total() == 18


def test_operators_accept_empty_tables_and_clashing_columns(spark, documents):
    for name in ("group", "id", "key", "n_words", "spans", "copies", "size", "positions", "row", "band"):
        documents = documents.withColumn(name, documents["source"])
    for frame, n in ((documents.limit(0), 0), (documents, documents.count())):
        counted = text_stats.with_counts(frame, keep_text=False)
        assert quality.judge(counted, quality.group_estimates(counted)).count() == n
        assert near_duplicates.near_duplicates(frame).count() == n
        assert repeated_passages.without_repeated_passages(frame).count() == n
        assert mixing.mix(frame).count() == n


def test_digest_of_nothing_kept(spark):
    words = " ".join(f"x{k}" for k in range(60))
    frame = spark.createDataFrame([(1, words), (2, words.replace(" ", "\n"))], "doc_id long, text string")
    kept = repeated_passages.without_repeated_passages(frame).orderBy("doc_id").collect()
    assert [hashlib.sha256(r.kept_text.encode()).hexdigest() for r in kept] == [
        hashlib.sha256(t.encode()).hexdigest() for t in (words, "")
    ]


def test_a_small_source_is_judged_by_its_language(spark):
    draw = random.Random(8)
    plain = [" ".join("abcde"[: draw.randrange(2, 6)] + str(draw.randrange(999)) for _ in range(90)) for _ in range(320)]
    rows = [(k, t, "en", "small" if k >= 290 else "large") for k, t in enumerate(plain[:300])]
    rows += [(k, " ".join(f"{w}###" for w in plain[k].split()), "en", "small") for k in range(300, 320)]
    rows += [(400 + k, plain[k], "xx", "rare") for k in range(3)]
    counted = text_stats.with_counts(spark.createDataFrame(rows, SCHEMA), keep_text=False)
    kept = {r.doc_id: r.kept for r in quality.judge(counted, quality.group_estimates(counted)).collect()}
    assert {k for k, good in kept.items() if not good} == set(range(300, 320))


def test_repeated_passages_with_shared_ids(spark):
    words = [f"w{k}" for k in range(40)]
    rows = [(1, " ".join(words)), (1, "x " + " ".join(words)), (1, " ".join(words)), (2, " ".join(words)), (None, "y z"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.without_repeated_passages(frame, size=20).collect()
    assert len(found) == len(rows)
    of = sorted((r.doc_id, r.n_words, r.n_removed) for r in found if r.doc_id is not None)
    assert of[-1] == (2, 40, 40) and {r.n_removed for r in found if r.doc_id is None} == {0}
    assert of[:3] in ([(1, 40, 0), (1, 40, 0), (1, 41, 40)], [(1, 40, 40), (1, 40, 40), (1, 41, 0)])

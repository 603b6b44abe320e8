"""The filter audit against running every order of filters on every document."""

import re
from collections import Counter
from itertools import permutations

from pitwall.llm import queries
from pitwall.llm.filter_audit import audit, mask_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(doc_id, text, rows):
    words, found = WORD.findall(text), set()
    if len(words) < 200:
        found.add("A")
    if 100 * len(set(words)) < 50 * len(words):
        found.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
        found.add("C")
    if re.search("[#$%&*|]", text):
        found.add("D")
    if any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in rows):
        found.add("E")
    return found


def by_hand(rows, labels):
    """rows: (doc_id, text, source); labels: doc_id -> (quality, toxic)."""
    fails = [(source or "", doc_id, failed(doc_id, text or "", rows)) for doc_id, text, source in rows]
    out, shapley = {}, Counter()
    for part in {p for p, _, _ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for p, i, f in fails if p == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                fail = sum(letter in f for _, f in everyone)
                shapley[part, letter] += len(gone)
                marks = [labels.get(i, (0, 0)) for i in gone]
                out[part, order, step] = (
                    len(left), len(gone), fail - len(gone), sum(f == {letter} for _, f in everyone),
                    sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks),
                )
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def as_dict(frame):
    rows = frame.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_audit_equals_running_every_order(spark):
    plain = " ".join(f"w{k}" for k in range(210))
    texts = [
        plain, plain, plain + " #", plain.upper(), "w " * 300, "w " * 300, "W# " * 300, "", None, "\t\n", "short",
        "Ünï " * 40, plain + "\x0b\x0c w", plain, " ".join(f"w{k}" for k in range(199)),
    ]
    rows = [(k, t, ["a", None, "", "b|"][k % 4]) for k, t in enumerate(texts)]
    rows += [(2, plain, "a"), (None, plain, "a"), (None, plain, "a"), (0, plain, "a"), (0, plain, "a")]
    labels = {0: (1, 0), 1: (1, 1), 2: (None, 1), 5: (0, 1), 8: (1, None), 13: (1, 1)}
    documents = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, source string, mask string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    assert as_dict(audit(mask_counts(documents, marks))) == by_hand(rows, labels)


def test_no_documents_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(mask_counts(documents, labels)).collect() == []


def test_query_on_odd_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [tuple(r) for r in documents]
    assert as_dict(queries.audit_filters(spark, folder)) == by_hand(rows, labels)

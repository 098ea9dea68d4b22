"""The filter audit against the same filters applied one document at a time."""

import re
from collections import Counter
from itertools import permutations

from adtally.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _failed(documents):
    """doc_id, text pairs in table order -> the letters that each fails."""
    seen, failed = {}, {}
    for i, (doc_id, text) in sorted(enumerate(documents), key=lambda d: d[1][0]):
        text = text or ""
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.setdefault(text, doc_id)
        failed[i] = {letter for letter, fails in tests.items() if fails}
    return [failed[i] for i in range(len(documents))]


def _brute_force(documents, labels):
    """Rows as a dict, each order applied to the documents one filter after another."""
    failed = _failed([(d[0], d[1]) for d in documents])
    rows, removals = {}, Counter()
    for part in {d[2] or "" for d in documents}:
        own = [(f, labels.get(d[0], (0, 0))) for d, f in zip(documents, failed, strict=True) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                failing = sum(letter in f for f, _ in own)
                removals[part, letter] += len(removed)
                rows[part, "".join(order), step] = [
                    len(left), len(removed), failing - len(removed), sum(f == {letter} for f, _ in own),
                    sum(q == 1 for _, (q, _) in removed), sum(t == 1 for _, (_, t) in removed), letter,
                ]
    return {k: (*v[:-1], removals[k[0], v[-1]]) for k, v in rows.items()}


def _found(table):
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    rows = table.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[n] for n in names) for r in rows}
    assert len(found) == len(rows)
    return found


def _audit(spark, documents, labels):
    table = spark.createDataFrame(documents, "doc_id long, text string, lang string").selectExpr("*", "1 AS part", "2 AS D")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    return filter_audit.filter_interactions(filter_audit.failed_filters(table, marks))


def test_odd_documents_equal_brute_force(spark, prose):
    """Texts made up for the test."""
    long = " ".join(prose(250))
    texts = [
        long, long, long.upper(), long + " #", "a " * 300, "A b\x0bc\x1cd", "", None, " \t\n", long, "a b é",
        " ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(199)), "x" * 100 + "ABC", "a b a b",
    ]
    documents = [(40 - i, text, ("en", None, "", "de")[i % 4]) for i, text in enumerate(texts)]
    labels = {40: (1, 0), 39: (1, 1), 38: (None, 1), 36: (0, 1), 33: (1, None), 7: (1, 1)}
    assert _found(_audit(spark, documents, labels)) == _brute_force(documents, labels)
    assert _found(_audit(spark, [], labels)) == {}


def test_given_documents_equal_brute_force(spark, data_dir_small, data_dir_odd):
    for folder in (data_dir_small, data_dir_odd):
        documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()
        labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
        expected = _brute_force([tuple(d) for d in documents], {r.doc_id: (r.quality, r.toxic) for r in labels})
        assert _found(filter_audit.document_filter_audit(spark, folder)) == expected


def test_a_word_has_one_number_in_all_shards(spark):
    texts = [(0, "b a b"), (1, None), (2, "c a"), (3, "A b"), (4, "")]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    matrix, dictionary = filter_audit.document_term_matrix(table, ["doc_id"])
    words = {r.term: r.word for r in dictionary.collect()}
    assert sorted(words.values()) == ["A", "a", "b", "c"]
    found = {}
    for shard in matrix.collect():
        for row, start, end in zip(shard.rows, shard.bounds[:-1], shard.bounds[1:], strict=True):
            terms = [words[t] for t in shard.terms[start:end]]
            found[row.doc_id] = dict(zip(terms, shard.counts[start:end], strict=True))
    assert found == {0: {"b": 2, "a": 1}, 1: {}, 2: {"c": 1, "a": 1}, 3: {"A": 1, "b": 1}, 4: {}}

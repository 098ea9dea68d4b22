"""Recall of repeated passages whose parts also stand in earlier documents."""

import pyarrow as pa
from corpus_pipeline import cut_repeated_passages


def test_passages_hidden_by_partial_sources_are_cut_from_the_corpus(spark, prose):
    """Texts made up for the test: the first documents hold parts of the passage that the last two share."""
    passage = prose(60)
    texts = [prose(40) + t + prose(40) for t in [passage[k : k + 49] for k in range(12)] + [passage, passage]]
    rows = [(i, " ".join(t), 0) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    left = {r.doc_id: r for r in cut_repeated_passages(spark, documents, "").collect()}
    assert left[13].text.split() == texts[13][:40] + texts[13][100:]
    assert all(left[i].text == rows[i][1] for i in range(13))
    assert all(r.n_chars == len(r.text) for r in left.values())

"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

import pytest
from helpers import duckdb_rows, spark_rows

from adtally.plans import audits, documents

CASES = [
    (documents.stored_document_totals, documents.STORED_DOCUMENT_TOTALS_SQL),
    (documents.retried_document_duplicates, documents.RETRIED_DOCUMENT_DUPLICATES_SQL),
    (documents.documents_per_collection_minute, documents.DOCUMENTS_PER_COLLECTION_MINUTE_SQL),
    (documents.documents_to_minute_counts, documents.DOCUMENTS_TO_MINUTE_COUNTS_SQL),
    (documents.collection_write_lag, documents.COLLECTION_WRITE_LAG_SQL),
    (audits.reread_records, audits.REREAD_RECORDS_SQL),
    (audits.offset_gaps, audits.OFFSET_GAPS_SQL),
    (audits.late_messages, audits.LATE_MESSAGES_SQL),
    (audits.late_log_lines, audits.LATE_LOG_LINES_SQL),
    (audits.topic_volume_per_partition_hour, audits.TOPIC_VOLUME_PER_PARTITION_HOUR_SQL),
    (audits.identical_payload_bursts, audits.IDENTICAL_PAYLOAD_BURSTS_SQL),
    (audits.dedupe_request_log, audits.DEDUPE_REQUEST_LOG_SQL),
    (audits.request_traffic_by_route, audits.REQUEST_TRAFFIC_BY_ROUTE_SQL),
]


@pytest.mark.parametrize("which", ["data_dir_small", "data_dir_odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir)
    assert spark_rows(df) == duckdb_rows(data_dir, sql, df.columns)


def test_small_ranges_give_the_same_gaps_and_late_rows(spark, data_dir_odd):
    from adtally.operators import topic_audit as T
    from adtally.sources.tables import read_topic_messages

    msgs = read_topic_messages(spark, data_dir_odd)
    assert spark_rows(T.offset_gaps(msgs, range_size=7)) == spark_rows(T.offset_gaps(msgs))
    assert spark_rows(T.late_messages(msgs, range_size=5)) == spark_rows(T.late_messages(msgs))

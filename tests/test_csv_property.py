"""Property: any text and any NULL pattern survive a CSV snapshot unchanged."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows_of, same_rows
from shelfline.sources.csv_snapshot import NULL_MARKER, read_csv, write_csv

# Any Unicode text except lone surrogates (not encodable) and the NULL marker itself.
texts = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=NULL_MARKER), max_size=40
)
cells = st.one_of(st.none(), texts, st.sampled_from(["", " ", "\t", "\r", "\n", '"', ",", "\\N", "null"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(cells, cells), min_size=1, max_size=30))
def test_any_text_round_trips(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id BIGINT, a STRING, b STRING")
    path = tempfile.mkdtemp(prefix="csv-property-") + "/snap"
    write_csv(df.repartition(2), path)
    back = read_csv(spark, path, "id BIGINT, a STRING, b STRING")
    assert same_rows(rows_of(back), rows_of(df))

import pyarrow.parquet as pq
import pytest

from fourfold.llm.queries import LABELS_SCHEMA
from fourfold.plans.actions import summary_frame
from fourfold.sources.tables import table_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session", params=["sf0.01", "odd", "empty"])
def corpus_dir(request, spark, data_root, tmp_path_factory):
    """Return each directory of documents and labels that corpus queries are tested against."""
    if request.param == "sf0.01":
        return f"{data_root}/sf0.01"
    output_dir = tmp_path_factory.mktemp("corpus")
    use_edge_cases = request.param == "odd"
    labels = [
        (1, 1, 1),
        (1, 1, 0),
        (2, 1, 0),
        (None, 1, 1),
        (3, None, None),
        (99, 0, 1),
    ] * use_edge_cases
    pq.write_table(
        make_documents_df(spark, EDGE_CASE_ROWS * use_edge_cases).toArrow(),
        table_path(output_dir, "documents"),
    )
    pq.write_table(
        summary_frame(spark, labels, LABELS_SCHEMA).toArrow(),
        table_path(output_dir, "labels"),
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the (doc_id, text) rows in `corpus_dir`, replacing null text with an empty string."""
    return [
        (row["doc_id"], row["text"] or "")
        for row in pq.read_table(table_path(corpus_dir, "documents")).to_pylist()
    ]

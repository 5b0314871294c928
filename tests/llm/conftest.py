import pytest
import sentencepiece

from hourlake.llm.queries import PIECE_MODEL, read_table, tokenizer_file


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    """Return the sample documents left-joined with their labels, ordered by ``doc_id``."""
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    return docs_df.join(labels_df, "doc_id", "left").orderBy("doc_id").collect()


@pytest.fixture(scope="session")
def piece_library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))

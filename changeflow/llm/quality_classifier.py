"""Text quality by compression: dictionaries of good and of bad text, and which one shortens a text more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .compression import TwoDictionaries, fit, labelled_sample, special_probability
from .tables import ship_package

#: Labelled documents of each label that the dictionaries and weights are fitted on.
SAMPLE = 4000
WINDOW = 1024


def fit_quality(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> TwoDictionaries:
    """Learn good from bad text from ``labels`` (doc_id, quality 0 or 1), over up to ``sample`` documents of each.

    Rows with a null id or label, and labels without a document, teach nothing.
    Without labelled rows every text counts as good.
    """
    texts = labelled_sample(docs, labels, "quality", sample)
    return fit(texts[1], texts[0], window=WINDOW)


def score_quality(docs: DataFrame, model: TwoDictionaries, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is good.

    All columns stay, in rows and order; a column already called ``score_col``
    is replaced.  Null and empty texts get one common score.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(score_col, 1 - special_probability(model, F.col(text_col)))

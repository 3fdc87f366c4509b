"""Toxic text by compression distance: dictionaries of toxic and of ordinary text, compared window by window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .compression import TwoDictionaries, fit, labelled_sample, special_probability
from .tables import ship_package

#: Labelled documents of each label that the dictionaries and weights are fitted on.
SAMPLE = 4000
WINDOW = 512

#: Probability from which a document counts as toxic.
THRESHOLD = 0.5


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> TwoDictionaries:
    """Learn toxic from ordinary text from ``labels`` (doc_id, toxic 0 or 1), over up to ``sample`` documents of each.

    Letters A-Z count the same in either case.  Rows with a null id or label,
    and labels without a document, teach nothing.  Without labelled rows every
    text counts as ordinary.
    """
    texts = labelled_sample(docs, labels, "toxic", sample)
    return fit(texts[0], texts[1], window=WINDOW, lower=True)


def score_toxicity(docs: DataFrame, model: TwoDictionaries, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic.

    All columns stay, in rows and order; a column already called ``score_col``
    is replaced.  Null and empty texts get one common score.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(score_col, special_probability(model, F.col(text_col)))

"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tidevault.llm.columns import split_on_whitespace
from tidevault.llm.decontamination import to_completion_items
from tidevault.llm.mixing import Margin, Mixture, fit_mixture, classify_topic
from tidevault.sources.datasets import Dataset

SEED = 17
SHARD_COUNT = 24
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
SAMPLE_FRACTION = 0.5


def fit_balanced_mixture(docs: DataFrame) -> Mixture:
    """Fit a mixture that samples half of the corpus by word count.

    Underrepresented topics, languages and especially sources are upweighted.
    """
    margins = {
        "topic": Margin(classify_topic("text"), exponent=0.9),
        "lang": Margin("lang", exponent=0.7),
        "source": Margin("source", exponent=0.5),
    }
    return fit_mixture(
        docs, margins, size(split_on_whitespace("text")), SAMPLE_FRACTION
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_completion_items(Dataset(spark, data_dir).read("benchmark"))

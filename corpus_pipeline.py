"""Convert raw documents to token files: ``python corpus_pipeline.py <tables> <output>``."""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tailwater.llm import stages
from tailwater.llm.tables import read_table
from tailwater.session import build_session, new_workspace_path

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("mixing", stages.mix),
    ("token_ids", stages.tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written to ``<output>/<stage>`` and read back. Token files are written
    to ``<output>/tokens``. ``output`` must be a new path and defaults to one in the shared workspace.
    """
    output = output or new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is stages.tokenize:
            stage = partial(stage, output=f"{output}/tokens")
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results and the token files"
    )
    args = parser.parse_args()
    result_df = run_pipeline(build_session("corpus pipeline"), args.tables, args.output)
    result_df.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()

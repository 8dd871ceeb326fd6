"""Fit boosted trees in a separate Spark session and print all scores. Usage: ``fit_alone <parquet_path> <cores>``."""

import json
import sys

from holdfast.models.learners import BoostedTrees
from holdfast.models.training_set import TrainingSet
from holdfast.session import get_session

if __name__ == "__main__":
    path, cores = sys.argv[1:]
    settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": cores,
        "spark.ui.enabled": "false",
    }
    data = TrainingSet.of(get_session(overrides=settings).read.parquet(path))
    scored = (
        BoostedTrees(trees=5, learning_rate=0.2).fit(data, ["a", "b"]).score(data.rows)
    )
    print(
        json.dumps(
            [prob for _, prob in sorted(scored.select("account_id", "prob").collect())]
        )
    )

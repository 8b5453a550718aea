"""Run a corpus plan: ``python -m riskframe.llm <plan> <data_dir> [options]``."""

import sys

from riskframe.__main__ import main
from riskframe.llm import plans

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.page_articles,
        plans.toxicity_scores,
        plans.secret_findings,
        plans.repeated_lines,
        plans.repeated_passages,
        plans.simhash_groups,
        plans.benchmark_contamination,
        plans.token_round_trip,
        plans.token_shard_export,
        plans.nearest_embeddings,
    )
}

if __name__ == "__main__":
    sys.exit(main(plans=PLANS))

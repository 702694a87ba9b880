"""CLI entry point for the corpus queries: ``python -m tidevault.llm NAME DATA_DIR``."""

import sys

from tidevault.query import main

sys.exit(main(areas=["llm"]))

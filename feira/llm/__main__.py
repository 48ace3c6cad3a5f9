"""``python -m feira.llm NAME DATA_DIR`` runs one of the corpus queries."""

import sys

from feira.cli import main
from feira.llm import queries

if __name__ == "__main__":
    sys.exit(main(topics={"Corpus operators": (queries,)}))

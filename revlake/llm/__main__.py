"""Command-line entry point for the corpus operators: ``python -m revlake.llm --help``."""

from revlake.cli import main
from revlake.llm import queries

OPTION_HELP = {
    "cosine": "the least cosine of a link",
    "k": "how many neighbours are listed for each query",
    "limit": "the number of tokens above which a document is marked",
    "query_step": "the vectors whose id is divisible by this are the queries",
    "store": "a new folder for the archive (default: one in the shared folder)",
    "threshold": "the least Jaccard similarity of a link",
    "tokenizer_file": "a .json or .model file (default: byte_bpe_50k.json in $TOKENIZER_DIR)",
    "width": "the words of a shingle",
}

if __name__ == "__main__":
    main(module=queries, option_help=OPTION_HELP)

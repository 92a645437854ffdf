"""Entry point for ``python -m revlake`` and ``spark-submit``."""

from revlake.cli import main

if __name__ == "__main__":
    main()

"""Entry point for running jobs with ``python -m curbcast`` or by passing this file to ``spark-submit``."""

from curbcast.cli import main

if __name__ == "__main__":
    main()

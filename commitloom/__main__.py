"""Run a job with ``python -m commitloom`` or by passing this file to ``spark-submit``."""

from commitloom.cli import main

if __name__ == "__main__":
    main()

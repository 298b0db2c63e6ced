"""Run a job with ``python -m versegate``, or pass this file to ``spark-submit``."""

from versegate.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

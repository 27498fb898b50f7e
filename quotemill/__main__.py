"""Entry point for running jobs with ``python -m quotemill`` or spark-submit."""

from quotemill.cli import main

if __name__ == "__main__":
    main()

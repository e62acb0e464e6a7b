"""Entry point for ``python -m warnpanel`` and ``spark-submit``."""

from warnpanel.cli import main

if __name__ == "__main__":
    main()

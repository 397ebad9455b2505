"""Entry point for ``python -m frontage`` and for ``spark-submit``."""

from frontage.cli import main

if __name__ == "__main__":
    main()

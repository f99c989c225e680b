"""Entry point for ``python -m rankweave`` and ``spark-submit``."""

from rankweave.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m zonelake`` and ``spark-submit``."""

from zonelake.cli import main

if __name__ == "__main__":
    main()

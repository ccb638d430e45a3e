"""Entry point for ``python -m scopecast`` and ``spark-submit``."""

from scopecast.cli import main

if __name__ == "__main__":
    main()

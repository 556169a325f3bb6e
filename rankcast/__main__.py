"""CLI entry point for ``python -m rankcast`` and ``spark-submit``."""

from rankcast.cli import main

raise SystemExit(main())

"""CLI entry point. Run `python -m ridetide --help` to list the jobs."""

from ridetide.cli import main

if __name__ == "__main__":
    main()

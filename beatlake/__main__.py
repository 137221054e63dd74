"""Command-line entry point."""

from beatlake.cli import main

if __name__ == "__main__":
    main()

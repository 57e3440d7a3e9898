"""Entry point for the CLI defined in `rentspark.cli`."""

from rentspark.cli import main

if __name__ == "__main__":
    main()

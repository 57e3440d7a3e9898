"""Entry point for running the corpus CLI with `python -m rentspark.llm` or `spark-submit`."""

from rentspark.llm.cli import main

if __name__ == "__main__":
    main()

"""Run a corpus job by name: ``python -m ebbwatch.llm JOB --data FOLDER --output FOLDER``."""

from ebbwatch.jobs import main
from ebbwatch.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)

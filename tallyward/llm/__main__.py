"""Run a corpus job from a shell: ``python -m tallyward.llm JOB DATA_DIR``."""

import sys

from tallyward.cli import main

if __name__ == "__main__":
    sys.exit(main(job_modules=["llm.jobs"]))

"""``python -m civitide.llm JOB DATA_DIR`` runs one corpus job."""

from civitide.cli import main
from civitide.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})

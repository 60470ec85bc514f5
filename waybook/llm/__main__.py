from waybook.cli import main
from waybook.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)

"""Check the job lists in the CLI and the README against the registry."""

from pathlib import Path

from staymart.cli import main
from staymart.plans.tables import PUBLISHED_TABLES
from staymart.registry import PACKAGES, all_jobs, discover_jobs


def test_cli_lists_each_job_once_with_description(capsys):
    main(["jobs"])
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [name for name, *_ in entries] == list(all_jobs())
    assert all(len(description_words) >= 4 for _, *description_words in entries)


def test_readme_lists_all_jobs_except_published_tables_and_basics():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    names = {
        name
        for package in PACKAGES
        if package != "basics"
        for name in discover_jobs(package)
    }
    assert not {
        name for name in names - set(PUBLISHED_TABLES) if f"`{name}`" not in readme
    }

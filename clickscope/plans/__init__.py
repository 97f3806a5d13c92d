"""Named jobs and reports: each reads the tables of a source folder and runs operators."""

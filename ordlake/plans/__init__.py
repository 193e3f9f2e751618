"""Jobs and queries built from the operators: daily runs, history metrics, audits."""

"""Models trained on transaction facts and analyst verdicts."""

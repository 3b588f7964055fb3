"""Film and catalog plans built from the operators; ``sql/`` holds reference SQL for tests."""

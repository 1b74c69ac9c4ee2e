"""End-to-end jobs: cleaning the archive and counting titles into outputs."""

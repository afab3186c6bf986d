"""Models, reports and end-to-end loads built from the operators."""

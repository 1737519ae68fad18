"""Models and jobs composed from the operators: staging, marts, quality, analyses, older models."""

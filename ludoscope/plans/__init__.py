"""The models, jobs and analyses, each a composition of DataFrame operators."""

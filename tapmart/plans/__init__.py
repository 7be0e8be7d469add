"""The warehouse layers (bronze, silver, gold) and the pipelines that build and maintain them."""

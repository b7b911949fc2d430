"""The queries: mart models, exploration, trends, reports, quality and market insight."""

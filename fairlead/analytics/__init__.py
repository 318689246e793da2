"""Analytics for member behaviour, mailings, fairs and lead scores."""

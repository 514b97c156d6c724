"""Customer analytics: identity resolution, duplicate detection, features and purchase history."""

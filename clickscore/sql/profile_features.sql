SELECT * FROM profile_features

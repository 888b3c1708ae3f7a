-- Victim descent codes and their labels.
SELECT * FROM (VALUES
    ('A', 'Other Asian'), ('B', 'Black'), ('C', 'Chinese'), ('D', 'Cambodian'), ('F', 'Filipino'),
    ('G', 'Guamanian'), ('H', 'Hispanic/Latin/Mexican'), ('I', 'American Indian/Alaskan Native'),
    ('J', 'Japanese'), ('L', 'Laotian'), ('O', 'Other'), ('P', 'Pacific Islander'), ('S', 'Samoan'),
    ('U', 'Hawaiian'), ('V', 'Vietnamese'), ('W', 'White'), ('Z', 'Asian Indian')
) AS t(code, label)

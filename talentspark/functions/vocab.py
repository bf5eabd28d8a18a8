"""Fixed word lists whose values must stay exactly as the matching rules define them."""

# Application statuses that mean the application is still pending or was
# withdrawn; such rows are left out of the training table.
EXCLUDED_STATUSES = [
    "Desistiu",
    "Desistiu da Contratação",
    "Em avaliação pelo RH",
    "Encaminhado ao Requisitante",
    "Encaminhar Proposta",
    "Inscrito",
    "Sem interesse nesta vaga",
]

# Application statuses labelled as a hire (contratado = 1); two of them are
# interview stages.  Any other status, NULL included, is labelled 0.
HIRED_STATUSES = [
    "Proposta Aceita",
    "Aprovado",
    "Contratado como Hunting",
    "Contratado pela Decision",
    "Entrevista Técnica",
    "Entrevista com Cliente",
    "Documentação CLT",
    "Documentação Cooperado",
    "Documentação PJ",
]

# Skills searched as lower-case substrings of applicant and job texts, in
# feature order.
SKILLS = [
    "python", "java", "javascript", "c#", ".net", "sql", "nosql", "django", "flask",
    "react", "angular", "vue", "aws", "azure", "gcp", "docker", "kubernetes",
    "machine learning", "deep learning", "ci/cd", "agile", "scrum", "git", "postgresql",
    "mongodb", "mysql", "linux", "cloud", "devops", "api", "rest",
]

# Portuguese stop words (141) removed from the TF-IDF tokens.
STOP_WORDS = [
    "a", "ao", "aos", "aquela", "aquelas", "aquele", "aqueles", "aquilo", "as", "às",
    "até", "com", "como", "da", "das", "de", "dela", "delas", "dele", "deles", "depois",
    "do", "dos", "e", "é", "ela", "elas", "ele", "eles", "em", "entre", "era", "eram",
    "essa", "essas", "esse", "esses", "esta", "estas", "este", "estes", "estou", "está",
    "estão", "eu", "foi", "fomos", "for", "fora", "foram", "fosse", "fossem", "fui", "há",
    "isso", "isto", "já", "lhe", "lhes", "mais", "mas", "me", "mesmo", "meu", "meus",
    "minha", "minhas", "muito", "na", "nas", "nem", "no", "nos", "nossa", "nossas",
    "nosso", "nossos", "num", "numa", "o", "os", "ou", "para", "pela", "pelas", "pelo",
    "pelos", "por", "porque", "qual", "quando", "que", "quem", "se", "sem", "ser", "será",
    "serão", "serei", "seremos", "seria", "seriam", "seu", "seus", "só", "somos", "sou",
    "sua", "suas", "também", "te", "tem", "tém", "temos", "tenho", "terá", "terão",
    "terei", "teremos", "teria", "teriam", "teu", "teus", "tive", "tivemos", "tiver",
    "tivera", "tiveram", "tivesse", "tivessem", "todas", "todo", "todos", "tu", "tua",
    "tuas", "um", "uma", "você", "vocês", "vos",
]

# Monitored categorical features, in layout order.  ``nivel profissional`` is
# spelled with a space in monitoring output and with an underscore in tables.
CATEGORICAL_FEATURES = [
    "nivel_profissional", "nivel_academico", "nivel_ingles", "nivel_espanhol", "local",
    "pais", "estado", "cidade", "regiao",
]
MONITOR_NAME = {"nivel_profissional": "nivel profissional"}

# Threshold at which a score counts as a predicted hire, and the baseline F1
# that concept drift is measured against.
DECISION_THRESHOLD = 0.7
BASELINE_F1 = 0.47
